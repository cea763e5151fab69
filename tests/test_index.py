"""The search index: batches, runs that become visible at once, and what failed tasks leave behind."""

import glob
import os

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from filing_analytics.sources import index


def some(spark, n, value):
    return spark.range(n).select(F.col("id").cast("string").alias("id"), F.lit(value).alias("v")).repartition(2)


def test_batches_and_resends(spark, tmp_path):
    records, target = some(spark, 45, "x"), index.ParquetIndex(f"file://{tmp_path}/idx")
    assert index.publish(records, target, batch_size=10) == 45
    sizes = sorted(spark.read.parquet(f).count() for f in glob.glob(f"{tmp_path}/idx/run=*/*.parquet"))
    # Full batches of both tasks and a remainder of each.
    assert sum(sizes) == 45 and sizes.count(10) >= 3 and len(sizes) <= 6 and min(sizes) > 0
    assert index.publish(some(spark, 5, "y"), target) == 5
    back = {r["id"]: r["v"] for r in target.read(spark, records.schema).collect()}
    assert back == {str(i): "y" if i < 5 else "x" for i in range(45)}


def test_batches_are_visible_only_after_the_commit(spark, tmp_path):
    target, batch = index.ParquetIndex(f"{tmp_path}/idx"), pa.table({"id": ["a"], "v": ["x"]})
    schema = some(spark, 1, "x").schema
    index.publish(some(spark, 0, "x"), target)
    name = target.add("2", batch)
    target.add("2", pa.table({"id": ["b"], "v": ["from an attempt that was lost"]}))
    assert target.read(spark, schema).count() == 0
    target.publish("2", [name])
    assert [tuple(r) for r in target.read(spark, schema).collect()] == [("a", "x")]
    assert len(glob.glob(f"{tmp_path}/idx/run=2/*")) == 1


def test_failed_run_leaves_nothing(spark, tmp_path):
    target = index.ParquetIndex(f"{tmp_path}/idx")
    index.publish(some(spark, 10, "x"), target)

    def fail(batches):
        for number, batch in enumerate(batches):
            yield batch
        raise ValueError("made up for the test")

    with pytest.raises(PySparkException):
        index.publish(some(spark, 10, "y").mapInPandas(fail, "id string, v string"), target, batch_size=2)
    assert len(os.listdir(f"{tmp_path}/idx")) == 1
    assert {r["v"] for r in target.read(spark, some(spark, 1, "x").schema).collect()} == {"x"}


def test_delete_keeps_the_old_index(spark, tmp_path):
    records = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "id string, v int")
    target = index.ParquetIndex(f"{tmp_path}/old")
    index.publish(records, target)
    left = index.delete_where(target.read(spark, records.schema), F.col("v") == 1, f"{tmp_path}/new")
    assert sorted(tuple(r) for r in left.collect()) == [("b", 2), ("c", None)]
    assert target.read(spark, records.schema).count() == 3
