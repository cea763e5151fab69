"""Joins with hot keys: same rows as a plain join, one pass over the large side, no task with a whole hot key."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from filing_analytics.operators.skew import keyed_join, spread_join, store_with_hot_keys
from filing_analytics.session import fits_broadcast, stored_with_size


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def large(spark):
    """A third of the rows has key 1, some have none, some have one that the other side lacks."""
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 10 == 1, None).otherwise(F.col("id")).cast("long")
    return spark.range(3000).select(key.alias("k"), F.col("id").alias("v"))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("key", ["long", "string"])
def test_same_rows_as_a_plain_join(spark, large, how, key):
    large = large.withColumn("k", F.col("k").cast(key))
    keyed = spark.range(2000).select(F.col("id").cast(key).alias("k"), (F.col("id") * 10).alias("attr"))
    want = rows(large.join(keyed, "k", how))
    assert rows(keyed_join(large, keyed, "k", how)) == want
    assert rows(keyed_join(large, keyed, "k", how, max_broadcast_rows=0, hot_rows=100)) == want
    assert rows(keyed_join(large, keyed, "k", how, max_broadcast_rows=0)) == want


def test_several_rows_for_a_key(spark):
    large = spark.range(2000).select((F.col("id") % 7).alias("term"), F.col("id").alias("doc"))
    keyed = spark.createDataFrame([(t, c) for t in range(5) for c in range(3)], "term bigint, label int")
    assert rows(keyed_join(large, keyed, "term", max_broadcast_rows=0, hot_rows=200)) == rows(large.join(keyed, "term"))


def test_empty_sides(spark, large):
    keyed = spark.createDataFrame([], "k long, attr long")
    assert keyed_join(large, keyed, "k", "left", max_broadcast_rows=-1).count() == 3000
    assert keyed_join(large.limit(0), keyed, "k", max_broadcast_rows=-1).count() == 0


def test_large_side_is_computed_once(spark, large):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    keyed = spark.range(2000).select(F.col("id").alias("k"), (F.col("id") * 10).alias("attr"))
    joined = keyed_join(large.mapInPandas(count, "k long, v long"), keyed, "k", "left", max_broadcast_rows=0, hot_rows=100)
    assert joined.count() == 3000 and computed.value == 3000


def test_hot_keys_are_spread(spark, large):
    stored, hot = store_with_hot_keys(large, "k", 100)
    assert hot == {1: 1000}
    keyed = spark.range(10).select(F.col("id").alias("k"))

    def tasks(batches):
        yield pd.DataFrame({"n": [sum((b["k"] == 1).sum() for b in batches)]})

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        counts = [r["n"] for r in spread_join(stored, keyed, "k", "inner", hot, 100).mapInPandas(tasks, "n long").collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert sum(counts) == 1000 and max(counts) < 500


def test_sizes(spark):
    df = spark.createDataFrame([("x" * 1000, 1, ["a"], {"k": 1}, None)] * 10, "`a.b` string, n int, l array<string>, m map<string,int>, z string")
    assert fits_broadcast(df, 10, 12_000) and not fits_broadcast(df, 9) and not fits_broadcast(df, 10, 10_000)
    assert stored_with_size(df, 10)[1] and not stored_with_size(df, 10, 10_000)[1]
    assert fits_broadcast(df.limit(0), 0, 0)
