"""Runs that follow one another, overlapping task attempts, odd ids and vectors, and long dictionary words."""

import pytest
from pyspark.sql import functions as F

from filing_analytics.operators import clustering, segment, text
from filing_analytics.plans import classification
from filing_analytics.sources import files


@pytest.fixture()
def scratch(tmp_path):
    return f"file://{tmp_path}"


def test_publish_three_runs_from_last_snapshot(spark, small_dir, scratch):
    docs = files.read_table(spark, small_dir, "table_docs")
    terms, filings = (files.read_table(spark, small_dir, n) for n in ("term_lists", "filing_docs"))
    tables, products = docs.count(), None
    for run in ("one", "two", "three"):
        store = classification.publish_products(docs, terms, filings, scratch, run)
        found = sorted(r["table_id"] for r in store.select("table_id").collect())
        assert found == sorted(set(found)) and found == (products or found)
        products = found
        docs = spark.read.parquet(f"{scratch}/table_docs_marked/{run}")
        assert docs.count() == tables


def test_odd_length_vectors_change_nothing_for_the_others(spark):
    points = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)] + [(100 + i, [9.0, 9.0, 9.0]) for i in range(3)]
                                   + [(200, None), (201, [])], "id long, features array<double>")
    assert clustering.vector_length(points) == 2
    assert clustering.fit_kmeans(points, 1) == [[9.5, 1.0]]
    assert clustering.vector_length(points.limit(0)) == 0


def test_exported_ids_may_hold_commas(spark, scratch):
    docs = spark.createDataFrame([("a,b_1", "x, {y}"), ("c_2", None)], "_id string, title string")
    files.key_json_lines(docs, "_id", ["title"]).write.text(f"{scratch}/dump")
    back = files.read_document_dump(spark, f"{scratch}/dump", "title string")
    assert sorted(tuple(r) for r in back.collect()) == [("a,b_1", "x, {y}"), ("c_2", None)]


def test_one_copy_of_a_document_is_taken_by_rule(spark):
    notices = spark.createDataFrame([(1, 5, "b"), (1, 3, "a"), (1, 9, "c"), (2, 1, None)], "doc_id long, category int, text string")
    assert sorted(tuple(r) for r in text.one_per_doc(notices).collect()) == [(1, 3, "a"), (2, 1, None)]


def test_segmentation_is_the_same_with_small_and_large_dictionaries(spark):
    texts = spark.createDataFrame([(1, "abcabcdx"), (2, ""), (3, None), (4, "年度报告，年度")], "doc_id long, cleaned string")
    words = spark.createDataFrame([("abc",), ("abcd",), ("ab",), ("年度",), ("年度报告",)], "word string")
    want = {1: ["abc", "abcd", "x"], 2: [], 3: [], 4: ["年度报告", "年度"]}
    for limit in (segment.BROADCAST_BYTES, 0):
        assert {r["doc_id"]: r["words"] for r in segment.segment(texts, words, broadcast_bytes=limit).collect()} == want
    long_word = words.unionByName(spark.range(1).select(F.repeat(F.lit("z"), 200).alias("word")))
    assert {r["doc_id"]: r["words"] for r in segment.segment(texts, long_word).collect()} == want


def test_vocabulary_files(spark):
    rows = [("a", "one_line", " x  y\tx\r\nz "), ("b", "term_per_line", "two words \r\n\r\n\tx\rx\n"), ("c", "one_line", "")]
    got = files.listed_terms(spark.createDataFrame(rows, "name string, layout string, content string")).collect()
    assert sorted(tuple(r) for r in got) == [("a", "x"), ("a", "x"), ("a", "y"), ("a", "z"), ("b", "two words"), ("b", "x"), ("b", "x")]


def test_rating_lines(spark):
    lines = ["1, 2 ,3.5", "3.0,+7,1e1,x", "99999999999,-1,NaN", "", "user,item,rating", "１,2,4.5f", "5,6", "1,1,1e999"]
    got = files.rating_fields(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 2, 3.5), (None, 7, 10.0), (None, -1, None), (None, None, None), (None, None, None),
                                           (None, 2, None), (5, 6, None), (1, 1, None)]
