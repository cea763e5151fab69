"""Sinks and sources: round trips, idempotent appends, batching and stream restarts."""

import shutil
import tempfile

import pytest

from filing_analytics.operators import tables as T
from filing_analytics.sources import files
from filing_analytics.streaming import jobs


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="fa-sink-")


def test_key_json_dump_round_trip(spark, scratch):
    # Made-up table row with control characters for the test.
    df = spark.createDataFrame([("t_1", "a,b\u0000\"", 2)], "_id string, title string, rowCount int")
    files.key_json_lines(df, "_id", ["title", "rowCount"]).write.text(f"{scratch}/dump")
    back = files.read_document_dump(spark, f"{scratch}/dump", "title string, rowCount int").first()
    assert (back.key, back.title, back.rowCount) == ("t_1", "a,b\u0000\"", 2)


def test_index_stream_upserts(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/table_docs.parquet")
    docs.write.parquet(f"{scratch}/in/one")
    jobs.start_index_stream(spark, f"{scratch}/in/*", f"{scratch}/idx", f"{scratch}/ckpt")
    docs.write.parquet(f"{scratch}/in/two")  # every table arrives again
    jobs.start_index_stream(spark, f"{scratch}/in/*", f"{scratch}/idx", f"{scratch}/ckpt")
    got = jobs.read_index_stream(spark, f"{scratch}/idx")
    n_ids = docs.select(T.table_id()).distinct().count()
    assert got.count() == n_ids == got.select("id").distinct().count()


def test_delimited_vocabulary_and_view(spark, scratch):
    with open(f"{scratch}/ratings.txt", "w") as fh:
        fh.write("1,10,4.5\n2,x,3.0\n3,30,\n")
    with open(f"{scratch}/vocab.txt", "w") as fh:
        fh.write("收入 成本  收入\n利润\n")
    rows = files.read_delimited(spark, f"{scratch}/ratings.txt", "user int, item int, rating double").collect()
    assert [(r.user, r.item, r.rating) for r in rows] == [(1, 10, 4.5), (2, None, 3.0), (3, 30, None)]
    vocab = files.read_vocabulary(spark, f"{scratch}/vocab.txt", "general")
    assert sorted(r.term for r in vocab.collect()) == ["利润", "成本", "收入", "收入"]
    top = files.query_view(vocab, "vocab_view", "SELECT term, count(*) AS c FROM vocab_view GROUP BY term ORDER BY c DESC, term LIMIT 1")
    assert top.first().term == "收入"


def test_index_stream_compaction(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/table_docs.parquet")
    docs.write.parquet(f"{scratch}/in/one")
    jobs.start_index_stream(spark, f"{scratch}/in/*", f"{scratch}/idx", f"{scratch}/ckpt")
    snap = jobs.compact_index_stream(spark, f"{scratch}/idx", f"{scratch}/snapshot")
    assert sorted(tuple(r) for r in snap.collect()) == \
        sorted(tuple(r) for r in jobs.read_index_stream(spark, f"{scratch}/idx").collect())
