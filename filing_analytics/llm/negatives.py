"""Hard negatives for contrastive training: rotated one-bit codes bound every score before integers are multiplied."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filing_analytics.llm.common import saved

ANCHOR_ROWS, CANDIDATE_ROWS = 1024, 8192
# One-bit codes kept for each vector, each of what the codes before it leave over, and bits for each value of an anchor.
LEVELS, PLANES = 3, 6
CODED = "vec_id long, label long, vector array<long>, dims int, code binary, aligned array<double>, rest double"


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """Every component as the whole number below ``scale`` times its value; null unless all are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def rotated(vectors: np.ndarray) -> np.ndarray:
    """The vectors turned by a fixed random rotation, which keeps inner products; zeros fill them up to a power of two."""
    width = max(64, 1 << max(0, vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    for signs in np.random.default_rng(1).choice([-1.0, 1.0], (2, width)):
        turned *= signs
        step = 1
        while step < width:
            halves = turned.reshape(len(turned), -1, 2, step)
            turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(len(turned), width)
            step *= 2
        turned /= np.sqrt(width)
    return turned


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``codes, aligned, rest``: signs of each rotated vector and of what they leave over, level by level.

    A code stands for the unit vector with those signs; ``aligned`` is its
    inner product with what it codes, and ``rest`` the length left at the end.
    """
    left, codes, aligned = rotated(vectors), [], []
    for _ in range(LEVELS):
        positive = left >= 0
        share = np.abs(left).mean(axis=1)
        codes.append(_words(positive))
        aligned.append(share * np.sqrt(left.shape[1]))
        left = left - np.where(positive, share[:, None], -share[:, None])
    return np.stack(codes, axis=1), np.stack(aligned, axis=1), np.linalg.norm(left, axis=1)


def score_bounds(anchors: np.ndarray, codes: np.ndarray, aligned: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values that the inner product of each anchor with each coded vector is never below and never above.

    Bits in common between the code and the bit planes of the anchor give the
    part along the code. What the code leaves over adds at most its length
    times that of the anchor (Cauchy-Schwarz).
    """
    turned = rotated(anchors)
    width, length = turned.shape[1], np.linalg.norm(turned, axis=1)
    low = turned.min(axis=1)
    step = (turned.max(axis=1) - low) / ((1 << PLANES) - 1)
    whole = np.rint((turned - low[:, None]) / np.where(step > 0, step, 1)[:, None]).astype(np.int64)
    rounded = low[:, None] + step[:, None] * whole
    lost = np.abs(turned - rounded).sum(axis=1) / np.sqrt(width)
    planes = [_words((whole >> p & 1).astype(bool)) for p in range(PLANES)]
    near = np.zeros((len(anchors), len(rest)))
    for level in range(codes.shape[1]):
        code = codes[:, level]
        common = np.zeros(near.shape, np.float32)
        for p, plane in enumerate(planes):
            for w in range(code.shape[1]):
                common += np.float32(1 << p) * np.bitwise_count(plane[:, None, w] & code[None, :, w])
        ones = np.bitwise_count(code).sum(axis=1)
        along = 2 * (step[:, None] * common + low[:, None] * ones) - rounded.sum(axis=1)[:, None]
        near += along / np.sqrt(width) * aligned[:, level]
    size = np.sqrt(rest**2 + (aligned**2).sum(axis=1))
    error = length[:, None] * (rest + 1e-9 * size) + lost[:, None] * aligned.sum(axis=1)
    return near - error, near + error


def _coded(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, some in batch.groupby(batch["vector"].map(len)):
            vectors = np.stack(some["vector"].to_numpy())
            codes, aligned, rest = encode(vectors.astype(np.float64))
            yield some.assign(dims=vectors.shape[1], code=[c.tobytes() for c in codes], aligned=list(aligned), rest=rest)


def _bounds(anchors: pd.DataFrame, offered: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, its place and the bounds of its scores with the vectors ``offered``."""
    codes = np.stack([np.frombuffer(c, np.uint64).reshape(LEVELS, -1) for c in offered["code"]])
    aligned, rest = np.stack(offered["aligned"].to_numpy()), offered["rest"].to_numpy()
    for start in range(0, len(anchors), 128):
        some = np.stack(anchors["vector"].to_numpy()[start:start + 128]).astype(np.float64)
        for i, (low, high) in enumerate(zip(*score_bounds(some, codes, aligned, rest))):
            yield start + i, low, high


def _likely(low: np.ndarray, high: np.ndarray, maybe: np.ndarray, sure: np.ndarray, k: int) -> np.ndarray:
    """Those of ``maybe`` that can be among the ``k`` best, of which ``sure`` are no doubt in question."""
    if sure.sum() < k:
        return maybe
    return maybe & (high >= np.partition(low[sure], -k)[-k])


def _positives(k: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(key: tuple, anchors: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(offered):
            ids, labels, vectors = offered["vec_id"].to_numpy(), offered["label"].to_numpy(), np.stack(offered["vector"].to_numpy())
            own, own_labels, asked = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), anchors["vector"].to_numpy()
            for i, low, high in _bounds(anchors, offered):
                same = (labels == own_labels[i]) & (ids != own[i])
                at = np.flatnonzero(_likely(low, high, same, same, k))
                scores = (vectors[at] * asked[i]).sum(axis=1)
                best = np.lexsort((ids[at], -scores))[:k]
                found += [(own[i], ids[at[j]], scores[j]) for j in best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])
    return run


def _negatives(k: int, least: int, most: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(key: tuple, anchors: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(offered):
            ids, labels, vectors = offered["vec_id"].to_numpy(), offered["label"].to_numpy(), np.stack(offered["vector"].to_numpy())
            own, own_labels, asked = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), anchors["vector"].to_numpy()
            for i, low, high in _bounds(anchors, offered):
                other = labels != own_labels[i]
                positives = anchors["positives"].iloc[i]
                likely = np.zeros(len(ids), bool)
                for p in positives:
                    floor, top = least * p["positive_score"] / 100, most * p["positive_score"] / 100
                    likely |= _likely(low, high, other & (high >= floor) & (low <= top), other & (low >= floor) & (high <= top), k)
                at = np.flatnonzero(likely)
                scores = (vectors[at] * asked[i]).sum(axis=1)
                order = np.lexsort((ids[at], -scores))
                for p in positives:
                    score = p["positive_score"]
                    fits = (100 * scores[order] >= least * score) & (100 * scores[order] <= most * score)
                    found += [(own[i], p["positive_id"], score, ids[at[j]], scores[j]) for j in order[fits][:k]]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return run


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   anchor_rows: int = ANCHOR_ROWS, candidate_rows: int = CANDIDATE_ROWS) -> DataFrame:
    """For each anchor and each of its best positives, the highest-scoring rows of other labels in a band below the positive.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (whole numbers); the
    condition ``anchors`` picks those that are searched for. The score of two rows is the
    inner product of their vectors, which must fit in 64 bits. An anchor's
    positives are the best rows of its label other than itself; a negative
    scores between ``least`` and ``most`` percent of its positive. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; ties go to the smaller
    ``vec_id``, and where nothing is in the band there are no rows.

    Rows with a null id, label or vector, or a null component, take no part. Rows that repeat an id
    count once (smallest label, then vector). Only vectors of one length are compared; other columns are ignored.

    Both sides are dealt into blocks by their ids, whatever their labels. A
    task bounds all scores of two blocks from one-bit codes and multiplies
    only where the bounds leave a pair in question: once for the positives, and once for the
    negatives when the positives are known.
    """
    chosen = rows.select("vec_id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    whole = chosen.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    one = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("anchor").alias("anchor"))
    coded = saved(one.select("vec_id", "row.label", "row.vector", "anchor").mapInPandas(_coded, CODED + ", anchor boolean"))
    counts = coded.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    blocks, tiles = max(1, -(-counts["anchors"] // anchor_rows)), max(1, -(-counts["rows"] // candidate_rows))

    def dealt(some: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        return some.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count).cast("long"))).withColumn(other, every)

    keys = ["block", "tile", "dims"]
    asked = coded.where("anchor").select("vec_id", "label", "vector", "dims")
    offered = dealt(coded.drop("anchor"), "tile", tiles, "block", blocks).groupBy(*keys)

    def best(found: DataFrame, of: list[str], score: str, name: str, k: int) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.col(score).desc(), name)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    nearest = dealt(asked, "block", blocks, "tile", tiles).groupBy(*keys).cogroup(offered).applyInPandas(
        _positives(positives), "anchor_id long, positive_id long, positive_score long")
    known = best(nearest, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    found = dealt(saved(asked.join(known, "vec_id")), "block", blocks, "tile", tiles).groupBy(*keys).cogroup(offered).applyInPandas(
        _negatives(negatives, least, most), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
