"""Text operators against plain-Python versions."""

import math
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from filing_analytics.operators import segment as SG
from filing_analytics.operators import text as TX


def longest_match(text, words):
    longest = max((len(w) for w in words), default=1)
    out, i = [], 0
    while i < len(text):
        step = 1
        for length in range(min(longest, len(text) - i), 1, -1):
            if text[i:i + length] in words:
                step = length
                break
        out.append(text[i:i + step])
        i += step
    return [w for w in out if not re.fullmatch(r"[\W_]+", w) or re.search(r"[^\W_]", w)]


def test_segment_forward_longest_match(spark):
    words = ["中国", "中国银行", "银行", "股份", "有限公司", "公司"]
    texts = [(1, "中国银行股份有限公司"), (2, "中国人民银行"), (3, ""), (4, "银行，公司！")]
    docs = spark.createDataFrame(texts, "doc_id bigint, cleaned string")
    dictionary = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r.doc_id: r.words for r in SG.segment(docs, dictionary).collect()}
    assert got[1] == ["中国银行", "股份", "有限公司"]
    assert got[2] == ["中国", "人", "民", "银行"]
    assert got[3] == []
    assert got[4] == ["银行", "公司"]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet="甲乙丙丁戊", min_size=1, max_size=30), min_size=1, max_size=20),
       st.lists(st.text(alphabet="甲乙丙丁戊", min_size=2, max_size=4), min_size=1, max_size=15))
def test_segment_matches_python(spark, texts, words):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, cleaned string")
    dictionary = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r.doc_id: r.words for r in SG.segment(docs, dictionary).collect()}
    for i, t in enumerate(texts):
        assert got[i] == longest_match(t, set(words))


def test_clean_notice_body(spark):
    # Made-up announcement body for the test.
    body = "公告, 详见 http://www.ex.com/a?b=1&c:2 第3条ABC。"
    df = spark.createDataFrame([(body,)], "body string")
    got = df.select(TX.clean_notice_body(F.col("body")).alias("c")).first().c
    assert got == "公告详见第条ABC。"


def test_tfidf_against_python(spark):
    texts = {1: "a b a", 2: "b c", 3: "", 4: "A\tb\nd"}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {(r.doc_id, r.term): (r.tf, r.df, r.weight) for r in TX.tfidf_weights(TX.tokenize(df)).collect()}
    toks = {d: t.lower().split() for d, t in texts.items()}
    n = len(texts)
    dfs = Counter(term for ts in toks.values() for term in set(ts))
    for d, ts in toks.items():
        for term, tf in Counter(ts).items():
            w = tf * math.log((n + 1) / (dfs[term] + 1))
            assert got[(d, term)][0] == tf and got[(d, term)][1] == dfs[term]
            assert math.isclose(got[(d, term)][2], w, abs_tol=1e-12)
    assert len(got) == sum(len(set(ts)) for ts in toks.values())


def test_last_document_weight_and_rank(spark):
    w = spark.createDataFrame([(1, "x", 1, 1, 5.0), (2, "x", 1, 1, 1.0), (1, "y", 1, 1, 3.0), (3, "z", 1, 1, 3.0)],
                              "doc_id bigint, term string, tf bigint, df bigint, weight double")
    got = [(r.term, r.doc_id, r.weight, r.rank) for r in TX.top_terms(w).orderBy("rank").collect()]
    assert got == [("y", 1, 3.0, 1), ("z", 3, 3.0, 2), ("x", 2, 1.0, 3)]


def test_tasks_take_documents_by_the_size_of_their_texts(spark, monkeypatch):
    monkeypatch.setattr(TX, "TASK_BYTES", 1000)
    notices = spark.createDataFrame([(i, "word " * 100) for i in range(60)], "doc_id long, text string")
    tokens = TX.tokenize(notices)
    sizes = [r["count"] for r in tokens.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 60 and max(sizes) <= 12
    assert {(r["doc_id"], r["count"]) for r in TX.hashed_counts(TX.term_frequencies(tokens)).collect()} == {(i, 100) for i in range(60)}
