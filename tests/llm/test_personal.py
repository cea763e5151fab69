"""Personal data in texts; all addresses and numbers here are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from filing_analytics.llm import personal


def by_regex(text):
    """The patterns written out as one expression each."""
    found = []
    for kind, pattern in enumerate([r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
                                    r"\+[0-9][\x20().0-9-]+[0-9]"]):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            fits = [True, all(int(p) <= 255 for p in m.group().split(".")) if kind == 1 else True, 16 <= len(digits) <= 19 and personal.passes_luhn(digits), 8 <= len(digits) <= 15]
            if fits[kind]:
                found.append((kind, *m.span()))
    return found


def test_patterns_against_plain_expressions():
    rng = random.Random(5)
    pieces = ["4111111111111111", "4111 1111-1111 1111", "1", "0001.2.3.4", "255.1.1.1.9", "256.1.1.1", "7.7.7", "a.b@c.de", "@x.y", "b@c", "b@c.d-e.f@g.h", "@@", "+4", "+49 (30) 12-34.5", "+1  2345678",
              " ", " ", "-", ".", "é", "𝒳", "x", "\n", "+", "()", "٣"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))
        assert personal.pattern_spans(text) == by_regex(text), text


def test_luhn():
    assert personal.passes_luhn("4111111111111111") and not personal.passes_luhn("4111111111111112") and personal.passes_luhn("0000000000000000")


def test_random_field_on_unseen_examples():
    weights, right, found, wanted = personal.learned_weights(), 0, 0, 0
    for text, answers in personal.examples(1000, seed=2):
        got = personal.best_spans(text, weights)
        right, found, wanted = right + len(set(got) & set(answers)), found + len(got), wanted + len(answers)
    assert right / found > 0.98 and right / wanted > 0.98


@pytest.mark.parametrize("text, more", [
    ("Cards 4111111111111111 5500005555555559.", ["card 4111111111111111", "card 5500005555555559"]),
    ("Call +1 (826) 555-4081 190.137.223.204 now", ["phone +1 (826) 555-4081"]),
    ("Order 1234567 of 2024-05-06, 4111111111111112, token 9b0b3c6a43eb78aa99cbd7049c572391524", []),
    ("No data at all. Or 3, 44 and 5.5!", []),
])
def test_random_field_adds_what_patterns_miss(text, more):
    known = personal.pattern_spans(text)
    added = sorted(personal.further_spans(text, known, personal.learned_weights()))
    assert [f"{personal.KINDS[k]} {text[a:b]}" for k, a, b in added] == more


def test_documents_with_odd_texts(spark):
    long = "1" * 200_000 + " " + "a" * 200_000 + "@b.cd " + "word " * 50_000 + "@" * 5000
    texts = [None, "", " ", "𝒳 a@b.cd 10.0.0.1", "10.0.0.1 a@b.cd", "10.0.0.1 a@b.cd", long]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal.find_personal_data(docs).collect()}
    assert got[0] == got[1] == got[2] == []
    assert got[3] == [("email", 2, 8, True), ("ip", 9, 17, True)]
    assert got[4] == got[5] == [("email", 9, 15, True), ("ip", 0, 8, True)]
    assert got[6] == [("email", 200_001, 400_006, True)]
    assert personal.find_personal_data(docs.limit(0)).count() == 0


def test_job_columns(spark, small_dir):
    got = personal.personal_documents(spark, small_dir)
    assert dict(got.dtypes) == {"doc_id": "bigint", "n_email": "bigint", "n_ip": "bigint", "n_card": "bigint", "n_phone": "bigint", "base_sha256": "string", "spans": "string"}
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = {r["doc_id"]: r for r in got.withColumn("empty", F.sha2(F.lit(""), 256)).collect()}
    assert set(rows) == set(texts)
    for doc, text in texts.items():
        spans = by_regex(text)
        assert [rows[doc][f"n_{k}"] for k in personal.KINDS] == [sum(s[0] == i for s in spans) for i in range(4)]
        assert {f"{personal.KINDS[k]}:{a}:{b}" for k, a, b in spans} <= set(rows[doc]["spans"].split(","))
        assert (rows[doc]["base_sha256"] == rows[doc]["empty"]) == (not spans)
