import glob
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from filing_analytics.session import configure


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="fa-test-ckpt-")
    session = (SparkSession.builder.master("local[4]").appName("filing-analytics-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def normalize(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple((k, normalize(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, normalize(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, digits) for x in v)
    return v


def duck(sf_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def as_bag(rows, cols):
    return Counter(tuple(normalize(r[c]) for c in cols) for r in rows)


def assert_same(df, sf_dir, sql):
    cols = df.columns
    got = as_bag([r.asDict() for r in df.collect()], cols)
    want = as_bag(duck(sf_dir, sql), cols)
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    assert got == want, f"extra={extra} missing={missing}"
