"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_analytics.llm.common import fingerprint, rows_of, running_sums, saved, table
from filing_analytics.llm.components import connected_groups, roots
from filing_analytics.llm.words import mix, shingle_sets

SLOTS = 256
# 42 bands of 6 slots: two texts of similarity 0.8 miss each other in all bands with probability 3e-6.
BANDS, BAND_SLOTS = 42, 6
# Every fourth slot, cut to a byte, serves for a first estimate. Two texts of similarity 0.8 agree in fewer than
# LIKELY of these 64 slots with probability 3e-7; two of similarity one third agree in so many with 9e-4.
SAMPLE_STEP, LIKELY = 4, 34
# Texts of one band compared in one task, and rows in a task.
PART_TEXTS, TASK_ROWS = 10_000, 200_000
# Shingles compared in one task; every text counts for at least TEXT_WEIGHT of them.
BLOCK_SHINGLES, TEXT_WEIGHT = 300_000, 300


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures (texts x 256 slots) of sets of 64-bit hashes.

    Every element ranks the slots by a random permutation of its own. In step
    j it offers its j-th slot the value j plus a random fraction (here in the
    upper 8 and lower 56 bits), and a slot keeps the least offer. A slot taken
    in one step can't change in a later one, so a text stops as soon as all
    its slots are taken.
    """
    signature = np.full(len(sets) * SLOTS, ~np.uint64(0))
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for step in range(SLOTS):
        if not len(elements):
            break
        bits = elements.view(np.uint8).reshape(-1, 8)
        slot = np.uint8(step) * (bits[:, 0] | 1) + bits[:, 1]
        slot = (slot ^ (slot >> 4)) * (bits[:, 2] | 1) + bits[:, 3]
        slot = (slot ^ (slot >> 3)) * (bits[:, 4] | 1) + bits[:, 5]
        fraction = mix(elements + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(8)
        np.minimum.at(signature, owner * SLOTS + slot, fraction | np.uint64(step << 56))
        open_texts = (signature.reshape(-1, SLOTS) == ~np.uint64(0)).any(axis=1)
        going = open_texts[owner]
        elements, owner = elements[going], owner[going]
    return signature.reshape(-1, SLOTS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band."""
    bands = signature[:, :BANDS * BAND_SLOTS].reshape(len(signature), BANDS, BAND_SLOTS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_SLOTS):
        key = mix(key * np.uint64(0x5851F42D4C957F2D) + bands[:, :, i])
    return key


def _sketch(k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch["text"], k):
                signature = super_minhash(sets)
                keys = band_keys(signature).view(np.int64)
                samples = np.ascontiguousarray(signature[:, ::SAMPLE_STEP].astype(np.uint8))
                full = np.array([len(s) > 0 for s in sets], bool)
                ends = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
                part = batch.slice(first, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[full].ravel())), pa.array([s.tobytes() for s in samples], pa.binary())],
                    names=["doc_id", "text_key", "n_shingles", "bands", "sample"])
    return run


def likely_links(bucket: np.ndarray, node: np.ndarray, samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each bucket, the nodes whose samples agree in at least ``LIKELY`` slots.

    Not every such pair is linked: a node that is reached already isn't compared again.
    """
    order = np.lexsort((node, bucket))
    bucket, node, samples = bucket[order], node[order], samples[order]

    def alike(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return (one == other).sum(axis=-1) >= LIKELY

    _, first, sizes = np.unique(bucket, return_index=True, return_counts=True)
    lead = np.repeat(first, sizes)
    near = alike(samples[lead], samples)
    links = [(lead[near], np.flatnonzero(near))]
    # Where all are like the first node, they are connected. The others are walked from node to node.
    whole = np.logical_and.reduceat(near, first) if len(first) else near
    for start, size in zip(first[~whole & (sizes > 2)].tolist(), sizes[~whole & (sizes > 2)].tolist()):
        left, reached = np.arange(start, start + size), []
        while len(left):
            if reached:
                at = reached.pop()
            else:
                at, left = left[0], left[1:]
            like = alike(samples[left], samples[at])
            links.append((np.full(like.sum(), at), left[like]))
            reached.extend(left[like].tolist())
            left = left[~like]
    a, b = (node[np.concatenate(side)] for side in zip(*links))
    return a[a != b], b[a != b]


def _compare_samples(rows: pd.DataFrame) -> pd.DataFrame:
    samples = np.frombuffer(b"".join(rows["sample"]), np.uint8).reshape(len(rows), -1)
    a, b = likely_links(rows.groupby(["key", "one", "two"]).ngroup().to_numpy(), rows["node"].to_numpy(), samples)
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()


def likely_copies(texts: DataFrame) -> DataFrame:
    """Links ``a, b`` between the ``texts`` (``node``, ``bands``, ``sample``) that share a band and look alike by their samples.

    Only texts of the same band are compared. A band with very many texts is
    dealt into parts, and each pair of parts is compared in a task of its own.
    """
    keys = texts.select("node", F.explode("bands").alias("key"))
    shared = saved(keys.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
                   .select("key", "texts", F.ceil(F.col("texts") / PART_TEXTS).alias("parts")))
    rows = shared.agg(F.sum(F.col("texts") * F.greatest(F.lit(1), F.col("parts") - 1))).first()[0] or 0
    others = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: p != F.col("part")))
    placed = (keys.join(shared, "key").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
              .join(texts.select("node", "sample"), "node")
              .select("node", "key", "sample", "part", F.explode(others).alias("other"))
              .select("node", "key", "sample", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")))
    task = F.pmod(F.xxhash64("key", "one", "two"), F.lit(rows // TASK_ROWS + 1)).alias("task")
    return placed.groupBy(task).applyInPandas(_compare_samples, "a long, b long").distinct()


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs with 100 * intersection >= ``percent`` * union, from exact intersection counts.

    Counts are products of 0/1 matrices over the shared elements, a slice of columns at a time.
    """
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    columns = np.split(column, [sizes[0].sum()])
    rows = [np.repeat(np.arange(len(n)), n) for n in sizes]
    common = np.zeros((len(left), len(right)))
    width = max(64, 2_000_000 // (len(left) + len(right)))
    orders = [np.argsort(c, kind="stable") for c in columns]
    for start in range(0, len(values), width):
        parts = []
        for side, order in enumerate(orders):
            a, b = np.searchsorted(columns[side], [start, start + width], sorter=order)
            part = np.zeros((len(sizes[side]), width), np.float32)
            part[rows[side][order[a:b]], columns[side][order[a:b]] - start] = 1
            parts.append(part)
        common += parts[0] @ parts[1].T
    return np.nonzero(100 * common >= percent * (sizes[0][:, None] + sizes[1][None, :] - common))


def _verify(k: int, percent: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets = [s for _, some in shingle_sets(pa.array(rows["text"], pa.large_string()), k) for s in some]
        node, block = rows["node"].to_numpy(), rows["block"].to_numpy()
        found = []
        for places in rows.groupby("group").indices.values():
            left, right = places[block[places] == key[0]], places[block[places] == key[1]]
            if not len(left) or not len(right):
                continue
            a, b = similar_pairs([sets[i] for i in left], [sets[i] for i in right], percent)
            a, b = node[left[a]], node[right[b]]
            nodes, root = roots(a[a != b], b[a != b])
            found.append(pd.DataFrame({"a": root, "b": nodes})[root != nodes])
        return pd.concat([pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)}), *found])
    return run


def near_copies(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its group of near copies.

    Two texts are linked if their sets of ``k``-word shingles share at least
    ``percent`` percent of their union; groups are all texts connected by
    links. Returns ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``
    (smallest ``doc_id`` of the group) and ``node`` (the text's own number).
    A text with fewer words is one shingle; a text without words, or null, has
    none and is a group of its own. Other columns are ignored.

    Equal texts are compared once. Texts that share a band key and look alike
    by a sample of their signatures, directly or through others, form a
    candidate group; groups are laid out in blocks of bounded size, and each
    pair of blocks of a group is compared exactly in one task, which returns
    links enough to connect what it found.
    """
    texts = docs.select("doc_id", fingerprint("text").alias("text_key"), "text")
    sketches = saved(texts.mapInArrow(
        _sketch(k), "doc_id long, text_key struct<a: long, b: long>, n_shingles long, bands array<long>, sample binary"))
    classes = saved(sketches.where("n_shingles > 0").groupBy("text_key").agg(
        F.min("doc_id").alias("low_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("sample").alias("sample"))
        .withColumn("node", F.monotonically_increasing_id()))
    candidates = connected_groups(likely_copies(classes))
    grouped = candidates.join(classes.select("node", "n", "low_id", "text_key"), "node")
    laid = running_sums(grouped, ["root", "n", "node"], {"before": F.col("n") + TEXT_WEIGHT})
    laid = saved(laid.withColumn("block", F.floor(F.col("before") / BLOCK_SHINGLES)))
    spans = laid.groupBy("root").agg(F.min("block").alias("from"), F.max("block").alias("to"))
    placed = laid.join(spans, "root").select(
        "node", F.col("root").alias("group"), "block", "from", "to", "text_key", F.coalesce("low_id", F.lit(0)).alias("id"))
    found = (texts.withColumn("id", F.coalesce("doc_id", F.lit(0))).join(placed, ["id", "text_key"]).dropDuplicates(["node"])
             .select("node", "group", "block", "text", F.explode(F.sequence("from", "to")).alias("other"))
             .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}))
    links = found.groupBy("one", "two").applyInPandas(_verify(k, percent), "a long, b long")
    groups = connected_groups(links)
    members = classes.select("node", "text_key", "low_id").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = members.groupBy("root").agg(F.min("low_id").alias("component_id"))
    members = members.join(smallest, "root").select("text_key", "node", "component_id")
    return sketches.drop("bands", "sample").join(members, "text_key", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))


def drop_near_copies(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest ``doc_id``.

    Rows without words all stay.
    """
    found = saved(near_copies(docs, k, percent))
    best = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), "text_key")).alias("best")
    kept = found.where("n_shingles > 0").groupBy("component_id").agg(best).select("best.doc_id", "best.text_key", F.lit(1).alias("copies"))
    empty = found.where("n_shingles = 0").select("doc_id", "text_key", F.lit(1).alias("copies"))
    return rows_of(docs, kept.unionByName(empty))


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    found = near_copies(table(spark, data_dir, "documents"), k=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
