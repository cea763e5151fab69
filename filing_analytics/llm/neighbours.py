"""Nearest neighbours by a block matrix join over int8 tiles with error bounds."""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_analytics.llm.common import saved, table

QUERY_ROWS, CANDIDATE_ROWS = 1024, 8192
# Partial lists that one task merges.
FAN_IN = 64
# Longest slice of a product of int8 values whose sum float32 holds exactly.
EXACT_DIMS = 1024
RESULT = "query_id long, query_block long, tile long, ids array<long>, scores array<double>"


def usable(vector: Column) -> Column:
    """True for vectors that are neither null nor zero and hold only finite values."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantized(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 values (held as float32), scale, length of the rounded vector and length of what rounding lost."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None])
    rounded = codes * scale[:, None]
    return codes.astype(np.float32), scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(vectors - rounded, axis=1)


def _tile(k: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(key: tuple, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            candidates = candidates.sort_values("vec_id")
            ids = candidates["vec_id"].to_numpy()
            vectors = np.stack(candidates["vector"].to_numpy()).astype(np.float64)
            asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
            codes, scale, length, lost = quantized(vectors)
            for start in range(0, len(asked), 128):
                some = asked[start:start + 128]
                own = queries["vec_id"].to_numpy()[start:start + 128]
                q_codes, q_scale, _, q_lost = quantized(some)
                near = np.zeros((len(some), len(ids)))
                for d in range(0, codes.shape[1], EXACT_DIMS):
                    near += q_codes[:, d:d + EXACT_DIMS] @ codes[:, d:d + EXACT_DIMS].T
                near *= q_scale[:, None] * scale
                # |q.v - near| <= |q| * lost(v) + lost(q) * |rounded v|, and a little for float rounding.
                error = np.linalg.norm(some, axis=1)[:, None] * lost + q_lost[:, None] * length
                error = error * (1 + 1e-9) + 1e-12 * (np.abs(near) + error)
                itself = own[:, None] == ids
                low = np.where(itself, -np.inf, near - error)
                floor = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(some), -np.inf)
                maybe = (near + error >= floor[:, None]) & ~itself
                for i, q in enumerate(some):
                    at = np.flatnonzero(maybe[i])
                    scores = (vectors[at] * q).sum(axis=1)
                    best = np.lexsort((ids[at], -scores))[:k]
                    found.append((own[i], key[0], key[1], ids[at[best]], scores[best]))
        return pd.DataFrame(found, columns=["query_id", "query_block", "tile", "ids", "scores"])
    return run


def _merge(k: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def run(key: tuple, lists: pd.DataFrame) -> pd.DataFrame:
        found = []
        for query, own in lists.groupby("query_id"):
            ranked = [zip((-s).tolist(), i.tolist()) for s, i in zip(own["scores"], own["ids"])]
            best = [pair for pair, _ in zip(heapq.merge(*ranked), range(k))]
            found.append((query, *key, [i for _, i in best], [-s for s, _ in best]))
        return pd.DataFrame(found, columns=["query_id", "query_block", "tile", "ids", "scores"])
    return run


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20,
            query_rows: int = QUERY_ROWS, candidate_rows: int = CANDIDATE_ROWS) -> DataFrame:
    """The ``k`` candidates with the largest inner product with each query, exactly.

    Both sides have ``vec_id`` and ``vector``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a
    candidate with the query's own id doesn't count. Vectors that are null,
    zero or not finite, and null ids, take no part; vectors are compared only with
    others of their length. Rows that repeat an id count as one vector, the
    smallest. Queries without any candidate have no rows.

    Both sides are dealt into blocks. For each pair of blocks a task
    multiplies int8 codes, keeps the pairs that the error bound can't exclude
    from the best ``k``, and recomputes those in double precision. Heaps merge
    the sorted lists of up to 64 tiles at a time.
    """
    def blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        # Renamed to itself, so that both sides may come from one table.
        own = rows.select(F.col("vec_id").alias("vec_id"), "vector")
        one = saved(own.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("vector").alias("vector"))
                    .withColumn("dims", F.size("vector")))
        count = max(1, -(-one.count() // size))
        return one.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count).cast("long"))), count

    asked, query_blocks = blocks(queries, query_rows)
    offered, tiles = blocks(candidates, candidate_rows)
    # Both sides need keys of one type, or equal keys are dealt to different tasks.
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    asked = asked.withColumnRenamed("block", "query_block").withColumn("tile", every(tiles))
    offered = offered.withColumnRenamed("block", "tile").withColumn("query_block", every(query_blocks))
    keys = ["query_block", "tile", "dims"]
    lists = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(_tile(k), RESULT)
    while tiles > 1:
        tiles = -(-tiles // FAN_IN)
        lists = lists.withColumn("tile", F.floor(F.col("tile") / FAN_IN)).groupBy("query_block", "tile").applyInPandas(_merge(k), RESULT)
    ranked = lists.select("query_id", F.posexplode(F.arrays_zip("ids", "scores")).alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.ids").alias("vec_id"), F.col("hit.scores").alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding, among all others."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors.where("vec_id % 20 = 0"), vectors, 20)
