"""Corpus operators on small made-up rows, against plain versions of what they compute."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filing_analytics.llm import chat, components, exact, licenses, mixing, near, neighbours, packing, passages, shards, toxicity, words
from filing_analytics.llm.common import running_sums

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    return spark.createDataFrame([(i, t, "en", source(i), len(t or "")) for i, t in enumerate(texts)], DOCS)


def prose(seed, n, vocabulary=5000):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, vocabulary, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts: null, empty, blank, repeated, differing in white space, and one very long."""
    long = prose(1, 30_000)
    return documents(spark, [None, "", " \t", "a b", "a  b", "a\nb ", long, long, long + " x", "One."])


def test_running_sums_with_ties_and_nulls(spark):
    rows = spark.createDataFrame([(1, 2), (1, 2), (None, 5), (0, 1)], "k int, v int")
    got = sorted((r["before"], r["v"]) for r in running_sums(rows, ["k"], {"before": F.col("v")}).collect())
    assert got == [(0, 5), (5, 1), (6, 2), (8, 2)]
    assert running_sums(rows.limit(0), ["k"], {"before": F.col("v")}).count() == 0


def test_shards_are_contiguous_and_balanced(spark):
    rows = spark.createDataFrame([(i, 10 + i % 7, "x") for i in range(500)], "doc_id long, n int, shard string")
    got = shards.balanced_shards(rows, F.col("n"), ["doc_id"], 7).orderBy("doc_id").collect()
    numbers = [r["shard"] for r in got]
    assert numbers == sorted(numbers) and set(numbers) == set(range(7))
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * 16
    assert all([r["slot"] for r in got if r["shard"] == s] == list(range(numbers.count(s))) for s in range(7))
    assert shards.balanced_shards(rows.limit(0), F.col("n"), ["doc_id"], 7).count() == 0


def test_mix_meets_targets(spark):
    rows = spark.createDataFrame([(i, s, n) for s, n, count in (("a", 10, 300), ("b", 7, 40), (None, 3, 9)) for i in range(count)],
                                 "doc_id long, source string, words long")
    got = mixing.mix_sources(rows, F.col("words")).collect()
    sizes = {"a": 3000, "b": 280, None: 27}
    # Weights 1, 2 and 3: b and the null source stop at three times their size, a has the rest.
    targets = {"b": 840.0, None: 81.0, "a": 3307 - 840.0 - 81.0}
    for source in sizes:
        own = [r for r in got if r["source"] == source]
        assert {r["source_size"] for r in own} == {sizes[source]}
        assert own[0]["target"] == pytest.approx(targets[source])
        assert sum(r["taken"] for r in own) == round(targets[source])
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)
    assert mixing.mix_sources(rows.limit(0), F.col("words")).count() == 0


def test_exact_copies(spark, odd):
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact.exact_copies(odd).collect()}
    assert got == {0: (0, 2, True), 1: (0, 2, False), 2: (2, 1, True), 3: (3, 2, True), 4: (3, 2, False), 5: (5, 1, True),
                   6: (6, 2, True), 7: (6, 2, False), 8: (8, 1, True), 9: (9, 1, True)}
    kept = exact.drop_exact_copies(odd.unionByName(odd))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 5, 6, 8, 9] and kept.columns == odd.columns


def test_block_names_survive_colliding_hashes(spark):
    docs = documents(spark, ["abcdefgh", "abcdefgh", "abcdabcd", "efghabcd", "abcd"])

    def weak(seed):
        # The first seed sends every block to one key.
        return (lambda b: F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))) if seed == 0 else exact._seeded(seed)

    named = exact.text_identities(docs.select("doc_id", "text"), block_chars=2, hashing=weak).collect()
    names = {r["doc_id"]: (r["depth"], r["name"]) for r in named}
    assert names[0] == names[1] and len(set(names.values())) == 4


def test_near_copies_against_all_pairs(spark):
    base = prose(3, 300).split()
    texts = [None, "", "Hello", "hello", "one two three"]
    for n in (0, 1, 3, 8, 12, 15, 30):
        changed = list(base)
        for j in range(n):
            changed[j * 9 + 4] = f"new{n}x{j}"
        texts.append(" ".join(changed))
    texts += [prose(s, 200) for s in range(10, 20)]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in near.near_copies(documents(spark, texts), k=4).collect()}
    assert got == {i: (root[i], len(sets[i])) for i in range(len(texts))}
    kept = near.drop_near_copies(documents(spark, texts), k=4)
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(len(texts)) if root[i] == i]


def test_pages_of_one_template_are_not_compared_in_full(spark, monkeypatch):
    # Half of each made-up page is the template, so any two share a third of their shingles.
    frame = prose(1, 60)
    pages = documents(spark, [f"{frame} {prose(1000 + i, 60)}" for i in range(600)] + [f"{frame} {prose(1000, 60)} more"])
    sketches = pages.select("doc_id", near.fingerprint("text").alias("text_key"), "text").mapInArrow(
        near._sketch(4), "doc_id long, text_key struct<a: long, b: long>, n_shingles long, bands array<long>, sample binary")
    texts = sketches.withColumnRenamed("doc_id", "node").select("node", "bands", "sample").persist()
    meetings = texts.select(F.explode("bands").alias("key")).groupBy("key").count().agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0]
    links = {(r["a"], r["b"]) for r in near.likely_copies(texts).collect()}
    assert meetings > 1000 and (0, 600) in links and len(links) < 30, (meetings, len(links))
    # Bands dealt into parts give the same groups.
    monkeypatch.setattr(near, "PART_TEXTS", 2)
    again = {(r["a"], r["b"]) for r in near.likely_copies(texts).collect()}
    assert {r["node"]: r["root"] for r in components.connected_groups(spark.createDataFrame(sorted(again), "a long, b long")).collect()} == \
        {r["node"]: r["root"] for r in components.connected_groups(spark.createDataFrame(sorted(links), "a long, b long")).collect()}


def test_likely_links_connect_all_alike():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 256, (6, 64), np.uint8)
    # Chains: each sample differs from the one before in ten slots, so its ends look unlike each other.
    samples = []
    for row in base:
        for step in range(6):
            row = row.copy()
            row[step * 10:step * 10 + 10] += 1
            samples.append(row)
    samples = np.array(samples)[rng.permutation(36)]
    bucket, node = np.arange(36) % 2, np.arange(36) + 100
    pairs = [(i, j) for i in range(36) for j in range(i) if bucket[i] == bucket[j] and (samples[i] == samples[j]).sum() >= near.LIKELY]
    want = components.roots(*(node[list(side)] for side in zip(*pairs)))
    got = components.roots(*near.likely_links(bucket, node, samples))
    assert [x.tolist() for x in got] == [x.tolist() for x in want]


def test_super_minhash_estimates_similarity():
    values = words.mix(np.arange(3000, dtype=np.uint64))
    a, b, one = near.super_minhash([values[:2000], values[500:2500], values[:1]])
    assert abs((a == b).mean() - 0.6) < 0.12
    assert len(set(one.tolist())) == near.SLOTS


def test_connected_groups_in_many_small_tasks(spark):
    path = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100)]
    got = components.connected_groups(spark.createDataFrame(path, "a long, b long"), task_links=5).collect()
    assert {r["node"]: r["root"] for r in got} == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}
    assert components.connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_packing_keeps_every_token(spark, odd):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encoder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {r["doc_id"]: np.array([*encoder.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4") for r in odd.collect()}
    got = packing.pack_sequences(odd, os.path.join(folder, "byte_bpe_50k.tiktoken")).toPandas()
    for doc, own in got.sort_values("start").groupby("doc_id"):
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == len(ids[doc])
        assert [zlib.crc32(ids[doc][a:a + n].tobytes()) for a, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    sequences = got.sort_values("offset").groupby("sequence_id")
    assert set(got["doc_id"]) == set(ids) and sequences["length"].sum().max() <= 2048
    assert all(own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] for _, own in sequences)


def test_added_tokens_in_texts(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encoder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # Made-up texts that hold the name of a token.
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n\nb", "<|endoftext |>"]
    got = packing.pack_sequences(documents(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    ids = [np.array([*encoder.encode(t, add_special_tokens=False).ids, 1], "<u4") for t in texts]
    assert {r["doc_id"]: (r["doc_tokens"], r["ids_crc32"]) for r in got} == {i: (len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)}


def test_long_gaps_are_encoded_like_any_text():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encoder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encode = packing._encoder(file.read())
    for gap in (" " * 1_200_000, "\n" * 20_000, " \t\u3000" * 5_000):
        for text in (gap, f"one{gap}", f"{gap}two", f"one {gap}two{gap}\nthree"):
            assert encode(text) == encoder.encode(text, add_special_tokens=False).ids


def test_differencing_gives_near_equal_windows():
    sizes = np.random.default_rng(5).integers(1, 513, 900)
    loads = np.bincount(packing.differencing(sizes, 100), sizes)
    assert len(loads) == 100 and loads.max() - loads.min() <= 40
    assert np.bincount(packing.fill_windows(np.array([1000, 1000, 1000]), 1999), [1000] * 3).max() <= 1999


def test_nearest_against_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=8)]) for i in range(60)]
    rows += [(60 + i, rows[3][1]) for i in range(5)]
    odd = [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8), (93, [None] * 8), (94, []), (None, [1.0] * 8), (3, rows[3][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    want = {}
    for q, v in rows[::3]:
        ranked = sorted((-float(np.sum(np.array(v) * np.array(c))), i) for i, c in rows if i != q)
        want |= {(q, n + 1): i for n, (_, i) in enumerate(ranked[:7])}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for size in (1000, 9):
            found = neighbours.nearest(vectors.where("vec_id % 3 = 0"), vectors, 7, size, size).collect()
            assert {(r["query_id"], r["rank"]): r["vec_id"] for r in found} == want and len(found) == len(want)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_perspectives(spark):
    # A made-up dialogue of three people.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, None, None), (1, 2, "bob", "Hello"),
            (1, None, "ann", "Bye"), (None, 0, "ann", "lost"), (2, 0, "system", "alone")]
    got = {r["speaker"]: r for r in chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {"ann", "bob"} and got["ann"]["n_turns"] == 5
    learned = lambda r: [r["rendered"][a:b] for a, b in zip(r["learn_from"], r["learn_to"])]
    assert learned(got["ann"]) == ["Hi < |im_end|><|im_end|>\n", "Bye<|im_end|>\n"]
    assert learned(got["bob"]) == ["Hello<|im_end|>\n"] and "user name=ann\nBye" in got["bob"]["rendered"]


def test_long_dialogue_is_whole_in_every_view(spark):
    # A made-up dialogue in which one person speaks only once.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "eve", "Only now.")] + [(1, i, ("ann", "bob")[i % 2], f"Turn {i}") for i in range(2, 1500)]
    got = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r["part"], r["speaker"], r["n_turns"]) for r in got} == {(p, s, n) for p, n in ((0, 1000), (1, 500)) for s in ("ann", "bob", "eve")}
    assert all(r["rendered"].startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>") for r in got)
    assert {len(r["learn_from"]) for r in got if r["speaker"] == "eve"} == {0, 1}


def test_license_statements(spark):
    texts = [prose(7, 50) + "\nRELEASED under the MIT license! " + prose(8, 50), "Licensed under CC BY-NC 4.0.", "under the MIT License", None, "",
             "Redistribution and use in source or binary forms, with or without modification, are permitted provided that the following conditions are met"]
    got = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert got == {(0, "MIT"), (1, "CC-BY-NC-4.0")}


def test_common_license_wordings(spark):
    lines = {"This project is licensed under the MIT License": "MIT", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
             "Apache License\nVersion 2.0, January 2004": "Apache-2.0", "licensed under CC BY-SA 3.0": "CC-BY-SA-3.0", "available under CC BY 4.0": "CC-BY-4.0",
             "distributed under the terms of the BSD 3-Clause License": "BSD-3-Clause", "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
             "a Creative Commons Attribution-ShareAlike 3.0 Unported License": "CC-BY-SA-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007": "AGPL-3.0",
             "licensed under the terms we agreed on": None, "the MIT campus is under the river": None}
    texts = [f"{prose(i, 30 + i)} {line}. {prose(80 + i, 25)}" for i, line in enumerate(lines)]
    got = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert got == {(i, name) for i, name in enumerate(lines.values()) if name}


def test_every_license_statement_is_found_as_its_own(spark):
    texts = [f"{prose(i, 20 + i % 9)} {wording} {prose(500 + i, 20)}" for i, (_, wording) in enumerate(licenses.TEMPLATES)]
    got = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(licenses.TEMPLATES)}


def test_licenses_with_similar_headers(spark):
    header = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
              "published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
    kinds = {"GPL-2.0": ("program", ";", "", ";", "2"), "GPL-3.0": ("program", ":", "", ",", "3"), "LGPL-2.1": ("library", ";", "Lesser ", ";", "2.1"),
             "LGPL-3.0": ("program", ":", "Lesser ", ",", "3"), "AGPL-3.0": ("program", ":", "Affero ", ",", "3")}
    texts = [f"{prose(i, 41 + i)} {header.format(*kind)} {prose(60 + i, 30)}" for i, kind in enumerate(kinds.values())]
    both = f"{texts[0]} {prose(90, 20)} {texts[1]}"
    got = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(documents(spark, [*texts, both])).collect()}
    assert got == {*enumerate(kinds), (5, "GPL-2.0"), (5, "GPL-3.0")}


def test_repeated_passages(spark):
    shared = prose(20, 80).split()
    fuzzy = [w if i % 25 else "typo" for i, w in enumerate(shared)]
    texts = [f"{prose(30 + i, 120)} {' '.join(p)} {prose(50 + i, 60)}" for i, p in enumerate((shared, shared, fuzzy, shared[:15], []))]
    got = passages.repeated_passages(documents(spark, [*texts, None, "", "short"])).toPandas()
    assert set(got["doc_id"]) == {0, 1, 2}
    assert (abs(got["from_word"] - 120) <= 3).all() and (abs(got["to_word"] - 200) <= 3).all()


def test_passages_of_repeated_lines(spark):
    lines = (prose(70, 9) + "\n") * 12
    texts = [f"{prose(71, 40)}\n{lines}{prose(72, 40)}", prose(73, 90), lines, f"{lines[:len(lines) // 4]}{prose(74, 60)}"]
    got = passages.repeated_passages(documents(spark, texts)).toPandas().groupby("doc_id").agg({"from_word": "min", "to_word": "max"})
    assert set(got.index) == {0, 2}
    assert (got["to_word"] - got["from_word"] >= 100).all()


def test_passages_made_of_stock_lines(spark):
    # Other documents hold two lines of a passage in a row, which is too short to count.
    lines = [prose(80 + i, 20) for i in range(3 * 12)]
    passages_ = [" ".join(lines[i:i + 3]) for i in range(0, len(lines), 3)]
    texts = [f"{prose(200 + i, 30)} {p} {prose(300 + i, 30)}" for i, p in enumerate(passages_ * 2)]
    pairs = [" ".join(lines[i:i + 2]) for i in range(len(lines)) if i % 3 < 2]
    texts += [f"{prose(400 + i, 30)} {pair} {prose(900 + i, 30)}" for i, pair in enumerate(pairs * 8)]
    got = passages.repeated_passages(documents(spark, texts)).toPandas()
    assert set(got["doc_id"]) == set(range(24))
    assert (got["to_word"] - got["from_word"] >= 58).all()


def test_changed_passages_whose_parts_stand_in_many_documents(spark):
    # Each half of a passage is in ten other documents, which is too short to count.
    texts, others = [], []
    for i in range(20):
        words_ = prose(20_000 + i, 64).split()
        changed = [w if at % 9 else f"other{at}" for at, w in enumerate(words_)]
        texts += [f"{prose(21_000 + 2 * i + n, 40)} {' '.join(p)} {prose(22_000 + 2 * i + n, 40)}" for n, p in enumerate((words_, changed))]
        others += [f"{prose(23_000 + 20 * i + n, 40)} {' '.join(p)} {prose(24_000 + 20 * i + n, 40)}"
                   for n, p in enumerate([words_[:38], words_[26:], changed[:38], changed[26:]] * 5)]
    got = passages.repeated_passages(documents(spark, texts + others)).toPandas()
    assert set(got["doc_id"]) == set(range(len(texts)))
    assert (got["doc_id"] // 2 == got["other_id"] // 2).all()


def test_passages_of_all_lengths_with_up_to_a_fifth_changed(spark):
    rng, texts = np.random.default_rng(6), []
    for i in range(200):
        length, share = rng.integers(55, 101), rng.random() / 5
        words_ = prose(7000 + i, length).split()
        changed = list(words_)
        for at in rng.permutation(length)[:int(share * length)]:
            changed[at] = f"other{at}"
        texts += [f"{prose(8000 + 2 * i + n, 40)} {' '.join(p)} {prose(9000 + 2 * i + n, 40)}" for n, p in enumerate((words_, changed))]
    got = passages.repeated_passages(documents(spark, texts)).toPandas()
    assert len(set(got["doc_id"])) >= 0.95 * len(texts) and (got["doc_id"] // 2 == got["other_id"] // 2).all()


def test_only_holders_with_a_passage_are_aligned():
    one = np.arange(145)
    line, passage = np.full((2, 145), -1)
    # 42 equal words and chance matches after them make four fifths of 50 words, but no passage.
    line[50:92] = one[50:92]
    line[[99, 101]] = one[[99, 101]]
    passage[50:105] = one[50:105]
    passage[55:100:5] = -1
    assert passages._likely(one, np.array([line, passage, one])).tolist() == [2, 1]
    same = np.array([line, passage])
    assert [len(passages.align(one, o, np.array([64]), np.array([64]), True)) for o in same] == [0, 1]


def test_chains_of_rising_matches():
    x = np.array([0, 10, 20, 200, 210, 215])
    rising = [c.tolist() for c in passages.collinear_chains(x, x + 7)]
    assert rising == [[3, 4, 5], [0, 1, 2]]
    # A match that does not rise stands alone and changes nothing else.
    mixed = [c.tolist() for c in passages.collinear_chains(np.append(x, 12), np.append(x + 7, 900))]
    assert mixed == [*rising, [6]]


def test_passages_with_changed_words(spark):
    rng, texts = np.random.default_rng(5), []
    for i in range(120):
        words_ = prose(2000 + i, 80).split()
        changed = list(words_)
        # Every eighth word, or 5, 10 or 15 in a hundred at random.
        for at in range(3, 80, 8) if i % 4 == 0 else rng.permutation(80)[:4 * (i % 4)]:
            changed[at] = f"other{at}"
        texts += [f"{prose(3000 + 2 * i + n, 40)} {' '.join(p)} {prose(4000 + 2 * i + n, 40)}" for n, p in enumerate((words_, changed))]
    got = passages.repeated_passages(documents(spark, texts)).toPandas()
    assert len(set(got["doc_id"])) >= 0.97 * len(texts)
    assert (got["doc_id"] // 2 == got["other_id"] // 2).all()


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(9)
    # Made-up insults stand for toxic text.
    toxic = rng.random(1200) < 0.2
    texts = [prose(1000 + i, 60, 400) + (" blockhead nitwit" if t else "") for i, t in enumerate(toxic)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 2], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).withColumn("out", toxicity.held_out("doc_id")).toPandas().set_index("doc_id")
    held = [i for i in range(1200) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert got.index[got["out"]].drop([1200, 1201], errors="ignore").tolist() == held
    assert np.mean([(got.loc[i, "score"] >= 0.5) == toxic[i] for i in held]) > 0.97
    assert got.loc[[1200, 1201], "score"].max() < 0.5
    untaught = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels.limit(0)))
    assert untaught.agg(F.max("score")).first()[0] < 0.01


def test_toxicity_with_as_many_toxic_as_clean_labels(spark):
    rng = np.random.default_rng(12)
    # Made-up insults stand for toxic text; 5 texts in 100 have them.
    toxic = rng.random(2500) < 0.05
    docs = documents(spark, [prose(5000 + i, 60, 400) + (" blockhead nitwit" if t else "") for i, t in enumerate(toxic)])
    chosen = [*np.flatnonzero(toxic)[:80], *np.flatnonzero(~toxic)[:80]]
    labels = spark.createDataFrame([(int(i), int(toxic[i])) for i in chosen], "doc_id long, toxic int")
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, labels).collect()}
    assert np.mean([i in kept for i in np.flatnonzero(~toxic)]) >= 0.97
    assert np.mean([i in kept for i in np.flatnonzero(toxic)]) <= 0.1


def test_words_match_a_plain_split():
    texts = ["A b\tC", "", None, " x\x0by ", "é É z", "one"]
    found = []
    for _, _, data, offsets in words.text_chunks(pa.array(texts)):
        starts, ends, first = words.word_spans(data, offsets)
        spans = [bytes(data[a:b]).decode() for a, b in zip(starts, ends)]
        found += [spans[a:b] for a, b in zip(first[:-1], first[1:])]
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (exact.drop_exact_copies(none), near.drop_near_copies(none), mixing.draw_mix(none), toxicity.drop_toxic(none, labels),
                   packing.pack_sequences(none, ranks), passages.repeated_passages(none), licenses.find_licenses(none),
                   chat.rotate_perspectives(turns), neighbours.nearest(vectors, vectors)):
        assert result.count() == 0


def test_pipeline_stages_keep_columns_and_odd_rows(spark, odd):
    labels = spark.createDataFrame([(3, 0)], "doc_id long, toxic int")
    more = odd.withColumns({"text_key": F.lit("own"), "score": F.lit(1), "size": F.lit(2)})
    for result in (toxicity.drop_toxic(odd, labels), exact.drop_exact_copies(odd), near.drop_near_copies(odd), mixing.draw_mix(odd)):
        assert result.columns == odd.columns and result.count() > 0
    for result in (toxicity.drop_toxic(more, labels), exact.drop_exact_copies(more), near.drop_near_copies(more), mixing.draw_mix(more)):
        assert result.columns == more.columns and {(r["text_key"], r["score"]) for r in result.collect()} == {("own", 1)}
