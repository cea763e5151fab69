"""Column expressions against plain Python."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filing_analytics.functions import java_hash, java_hash_bucket, remove_index_rejected


def python_java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) % (1 << 32)
    return h - (1 << 32) if h >= (1 << 31) else h


def test_java_hash_known_values(spark):
    words = ["", "a", "abc", "中文", "😀x", "营业收入", "hello world"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = {r.s: r.h for r in df.select("s", java_hash("s").alias("h")).collect()}
    assert got == {w: python_java_hash(w) for w in words}
    assert got["abc"] == 96354  # "abc".hashCode() in Java


def test_java_hash_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(java_hash("s").alias("h")).first().h is None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=60))
def test_java_hash_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select("i", java_hash("s").alias("h"), java_hash_bucket("s", 1 << 20).alias("b")).collect()
    for r in rows:
        assert r.h == python_java_hash(texts[r.i])
        assert r.b == python_java_hash(texts[r.i]) % (1 << 20)


def test_index_rejected_characters(spark):
    # Made-up text with control and non-characters for the test.
    raw = "a\u0000b\u0001\tc\nd\re\u007f f﷐g﷑h﷮i﷯j￾k￿l　m"
    df = spark.createDataFrame([(raw,)], "s string")
    got = df.select(remove_index_rejected(F.col("s")).alias("c")).first().c
    assert got == "ab\tc\nd\re\u007ff﷐ghi﷯jkl　m"
