"""Helpers shared by the corpus operators: lineage cuts, distributed running sums, file locations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filing_analytics.session import checkpoint_root

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder.

    Later steps read the stored rows, so row numbers and partition numbers in
    it stay as they are when an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def running_sums(rows: DataFrame, order: Sequence[str], values: Mapping[str, Column]) -> DataFrame:
    """``rows`` with, for each name in ``values``, the sum of that value over all earlier rows.

    The rows are sorted over the cluster by range partitions; each partition
    adds up its own values, and only one total per partition is summed
    centrally. Equal rows are told apart by their place in the input, so one
    frequent key spreads over many partitions.
    """
    tie, part = "__row", "__part"
    keys = [*order, tie]
    # Stored before the sort, which reads its input twice: once to find the ranges.
    placed = saved(rows.withColumns({f"__value_{n}": v.cast("long") for n, v in values.items()} | {tie: F.monotonically_increasing_id()}))
    placed = saved(placed.repartitionByRange(*keys).withColumn(part, F.spark_partition_id()))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part).agg(*[F.sum(f"__value_{n}").alias(f"__total_{n}") for n in values])
              .select(part, *[F.coalesce(F.sum(f"__total_{n}").over(before), F.lit(0)).alias(f"__start_{n}") for n in values]))
    inside = Window.partitionBy(part).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: as many as the shuffle has partitions, whatever the data size.
    summed = placed.join(F.broadcast(starts), part).withColumns(
        {n: F.col(f"__start_{n}") + F.coalesce(F.sum(f"__value_{n}").over(inside), F.lit(0)) for n in values})
    return summed.drop(tie, part, *[f"__{kind}_{n}" for kind in ("value", "start") for n in values])


def word_count(text: str) -> Column:
    """Number of words in a text column; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fingerprint(value: Column | str) -> Column:
    """128 bits that tell texts apart: two hashes with different seeds."""
    return F.struct(F.xxhash64(F.lit(1), value).alias("a"), F.xxhash64(F.lit(2), value).alias("b"))


def rows_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``docs`` named by ``chosen`` (``doc_id``, ``text_key``, ``copies``), each as often as ``copies`` says.

    ``text_key`` is the fingerprint of the text. Rows equal in both are taken
    as one row, so ``copies`` counts for all of them together.
    """
    wanted = (chosen.groupBy("doc_id", "text_key").agg(F.sum("copies").alias("__copies")).where("__copies > 0")
              .select(F.coalesce("doc_id", F.lit(0)).alias("__id"), F.col("doc_id").isNull().alias("__no_id"), F.col("text_key").alias("__text"), "__copies"))
    keyed = docs.withColumns({"__id": F.coalesce("doc_id", F.lit(0)), "__no_id": F.col("doc_id").isNull(), "__text": fingerprint("text")})
    keys = ["__id", "__no_id", "__text"]
    found = keyed.join(wanted, keys).dropDuplicates(keys)
    repeated = found.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return repeated.select(docs.columns)
