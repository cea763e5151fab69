"""Segmentation with dictionaries too large for a task: same words, and few pieces of text leave the tasks."""

import random

import numpy as np

from filing_analytics.operators import segment


def test_large_dictionary_gives_the_same_words(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("甲乙丙丁戊己庚辛a𝒳") for _ in range(rng.randint(1, 6)))
    words = [word() for _ in range(400)] + ["甲" * 300]
    texts = [(i, "".join(word() for _ in range(rng.randint(0, 60)))) for i in range(60)]
    texts += [(3, "甲乙丙丁"), (None, words[0] * 3), (100, None), (101, ""), (102, "甲" * 2000)]
    docs = spark.createDataFrame(texts, "doc_id bigint, cleaned string")
    dictionary = spark.createDataFrame([(w,) for w in words + words[:9]] + [(None,)], "word string")
    small, large = ([tuple(r) for r in segment.segment(docs, dictionary, broadcast_bytes=limit).collect()] for limit in (segment.BROADCAST_BYTES, 0))
    assert sorted(small, key=str) == sorted(large, key=str) and len(small) == len(texts)
    assert segment.segment(docs.limit(0), dictionary, broadcast_bytes=-1).count() == 0
    assert {tuple(r["words"]) for r in segment.segment(docs.where("doc_id = 3"), dictionary.limit(0), broadcast_bytes=-1).collect()} >= {tuple("甲乙丙丁")}


def test_filter_lets_all_words_and_little_else_pass(spark):
    rng = np.random.default_rng(2)
    words = sorted({"".join(map(chr, rng.integers(0x4E00, 0x5E00, rng.integers(2, 5)))) for _ in range(20_000)})
    bits, lengths = segment.word_filter(spark.createDataFrame([(w,) for w in words], "word string"))
    assert lengths == [2, 3, 4]

    def share(some):
        places = segment.filter_places(np.array([h[0] for w in some for _, h in segment.piece_hashes(w, [len(w)])]), 8 * len(bits))
        return (bits[places >> 3] >> (places & 7) & 1).all(axis=0).mean()

    assert share(words) == 1
    assert share(["".join(map(chr, rng.integers(0x6E00, 0x7E00, 3))) for _ in range(20_000)]) < 0.02


def test_few_pieces_leave_the_tasks(spark):
    words = spark.createDataFrame([("甲乙",), ("丙丁戊",), ("己庚辛壬癸",)], "word string")
    text = "甲乙子丑寅卯" * 200 + "丙丁戊"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    sent = docs.mapInPandas(segment._likely(words), "doc_id bigint, word string").collect()
    assert {"甲乙", "丙丁戊"} <= {r["word"] for r in sent} and len(sent) < 10


def test_texts_are_cut_a_few_at_a_time():
    texts = ["ab", "", "abcdef", "a", "b", "c" * 50, ""]
    assert list(segment.slices(texts, 4)) == [(0, 3), (3, 6), (6, 7)]
    assert list(segment.slices([], 4)) == []
