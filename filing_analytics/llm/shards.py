"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_analytics.llm.common import running_sums, saved, table


def balanced_shards(rows: DataFrame, size: Column, order: list[str], shards: int) -> DataFrame:
    """``rows`` with ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (place in the shard, from 0).

    Rows are taken in the order of ``order`` (nulls first) and cut where the
    running size passes each multiple of total / ``shards``; a row belongs to
    the shard that holds its middle. Shard sizes therefore differ from the
    target by no more than the largest row. Rows that are larger than a whole
    shard leave later shards empty; an empty table gives no rows; columns of
    the input named like an added column are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    sized = rows.withColumn("size", size.cast("long"))
    summed = saved(running_sums(sized, order, {"__bytes": F.col("size"), "__rows": F.lit(1)}))
    total = summed.agg(F.sum("size")).first()[0] or 0
    middle = (F.col("__bytes") + F.col("size") / 2) / F.lit(max(float(total), 1.0))
    placed = summed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("__rows").alias("__first"))
    # One row per shard.
    return (placed.join(F.broadcast(first), "shard")
            .withColumn("slot", F.col("__rows") - F.col("__first"))
            .drop("__bytes", "__rows", "__first"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Place of every document in 40 shards: bytes of its text plus 16 for its frame."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = balanced_shards(docs, F.col("n_bytes") + 16, ["doc_id", "n_bytes", "text_crc32"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
