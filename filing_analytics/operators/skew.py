"""Equi-joins of a large side with a side holding few rows per key, safe for hot keys.

One key may carry a large share of the large side (one filing owning a tenth
of all tables, one vertex receiving a tenth of all edges). When the keyed side
is proven small it is simply broadcast. Otherwise the large side is computed
once into the checkpoint folder, and a sketch of frequent keys is filled as
its rows pass by. Only the keys that the sketch names are then spread: their
rows are dealt to several tasks, and their keyed rows are copied to each of
them. Every row is joined by one shuffle join, and no task receives all rows
of a hot key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from filing_analytics.session import BROADCAST_ROW_LIMIT, checkpoint_root, fits_broadcast, stored_with_size

# Keys that the sketch of frequent keys keeps count of, and those it reports at most. A key with more than about a
# ten-thousandth of all rows is never missed.
TRACKED_KEYS, HOT_KEYS = 16_384, 10_000
# Rows of one key that a task may get.
HOT_ROWS = 1_000_000
# Tasks that rows without a key are dealt to; they match nothing.
NULL_PARTS = 64


def store_with_hot_keys(rows: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> tuple[DataFrame, dict]:
    """``rows`` computed once into the checkpoint folder, and the keys with at least ``hot_rows`` rows with their row counts."""
    checkpoint_root(rows.sparkSession)
    seen = Observation()
    frequent = F.expr(f"approx_top_k(`{key}`, {HOT_KEYS}, {TRACKED_KEYS})")
    stored = rows.observe(seen, frequent.alias("frequent")).checkpoint(eager=True)
    return stored, {r["item"]: r["count"] for r in seen.get["frequent"] or () if r["item"] is not None and r["count"] >= hot_rows}


def spread_join(large: DataFrame, keyed: DataFrame, key: str, how: str, hot: Mapping, hot_rows: int) -> DataFrame:
    """Shuffle join in which the rows of a ``hot`` key (with its number of rows) meet in several tasks, ``hot_rows`` in each."""
    spark, part, parts = large.sparkSession, "__part", "__parts"
    # At most HOT_KEYS rows.
    known = F.broadcast(spark.createDataFrame(
        [(k, -(-n // hot_rows)) for k, n in hot.items()], large.select(key, F.lit(0).alias(parts)).schema))
    number = F.pmod(F.monotonically_increasing_id(), F.when(F.col(key).isNull(), NULL_PARTS).otherwise(F.coalesce(parts, F.lit(1))))
    dealt = large.join(known, key, "left").withColumn(part, number).drop(parts)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(parts, F.lit(1)).cast("long") - 1))
    copied = keyed.join(known, key, "left").withColumn(part, every).drop(parts)
    return dealt.join(copied, [key, part], how).drop(part)


def keyed_join(large: DataFrame, keyed: DataFrame, key: str, how: str = "inner",
               max_broadcast_rows: int = BROADCAST_ROW_LIMIT, hot_rows: int = HOT_ROWS, stored: bool = False,
               hot: Mapping | None = None) -> DataFrame:
    """Join ``large`` with ``keyed`` (few rows for each ``key``) as an inner or left join.

    ``hot_rows`` is the number of rows of ``large`` above which a key is
    treated as hot. ``keyed`` is computed once into the checkpoint folder,
    unless it is ``stored`` already, and so is ``large`` if ``keyed`` is too
    large to be broadcast. A ``large`` side that serves several joins can be
    stored before by ``store_with_hot_keys``, whose keys are then given as ``hot``.
    """
    if how not in ("inner", "left"):
        raise ValueError("keyed_join supports inner and left joins")
    if stored:
        small = fits_broadcast(keyed, max_broadcast_rows)
    else:
        keyed, small = stored_with_size(keyed, max_broadcast_rows)
    if small:
        return large.join(F.broadcast(keyed), key, how)
    if hot is None:
        large, hot = store_with_hot_keys(large.where(F.col(key).isNotNull()) if how == "inner" else large, key, hot_rows)
    return spread_join(large, keyed, key, how, hot, hot_rows) if hot or how == "left" else large.join(keyed, key, how)
