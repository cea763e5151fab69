"""Mixing of sources to target weights, counted in words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_analytics.llm.common import fingerprint, rows_of, running_sums, saved, table, word_count
from filing_analytics.session import bounded_broadcast

# Weights dealt to the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)
# No document is taken more often than this.
MAX_EPOCHS = 3


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per ``source``: ``source_size`` and ``target``, its share of the words of all sources.

    Shares follow the weights; a source stops at ``max_epochs`` times its own
    size and the others share the excess by weight. With sources sorted by
    size per weight, the common level (words per weight) follows from running
    sums, with no repeated resharing.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("__none", F.col("source").isNull())
    numbered = running_sums(sources, ["__none", "source"], {"__at": F.lit(1)})
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("__at") % len(weights) + 1).cast("int"))
    weighted = numbered.withColumn("__weight", weight).withColumn("__ratio", F.col("source_size") / F.col("__weight"))
    level = saved(running_sums(weighted, ["__ratio", "__at"], {"__full": F.col("source_size"), "__used": F.col("__weight")}))
    total = level.agg(F.sum("source_size").alias("size"), F.sum("__weight").alias("weight")).first()
    share = (F.lit(total["size"] or 0) - max_epochs * F.col("__full")) / (F.lit(total["weight"] or 0) - F.col("__used"))
    best = level.where(share <= max_epochs * F.col("__ratio")).agg(F.max(share)).first()[0] or 0.0
    return level.select("source", "source_size", F.least(
        F.lit(float(best)) * F.col("__weight"), (max_epochs * F.col("source_size")).cast("double")).alias("target"))


def mix_sources(docs: DataFrame, size: Column, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``source`` and more) with the words that the mix takes from it.

    Adds ``size`` (the given word count), ``source_size``, ``target``,
    ``epochs`` (whole copies), ``extra`` (words of one more, cut copy) and
    ``taken`` (all words). Documents of a source stand in a random order fixed
    by ``seed`` and ``doc_id``; whole epochs are taken first, and the last one
    is cut where the budget ends. Null sources form one source. Repeated rows
    count as rows of their own. An empty table gives no rows. Input columns
    named like an added column are replaced.
    """
    sized = saved(docs.drop("source_size", "target", "epochs", "extra", "taken").withColumns(
        {"size": size.cast("long"), "__key": F.xxhash64(F.lit(seed), "doc_id"), "__none": F.col("source").isNull()}))
    targets = saved(source_targets(sized))
    ordered = saved(running_sums(sized, ["__none", "source", "__key"], {"__before": F.col("size")}))
    starts = ordered.groupBy("source").agg(F.min("__before").alias("__start")).withColumnRenamed("source", "__source")
    # One row for each source: sent to the documents, so that those of a large source stay where they are.
    known = bounded_broadcast(saved(targets.join(starts, F.col("source").eqNullSafe(F.col("__source"))).drop("source")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - F.col("epochs") * F.col("source_size") - (F.col("__before") - F.col("__start"))
    return (ordered.join(known, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("epochs", epochs)
            .withColumn("extra", F.greatest(F.lit(0), F.least("size", rest)).cast("long"))
            .withColumn("taken", F.col("epochs") * F.col("size") + F.col("extra"))
            .drop("__source", "__none", "__key", "__before", "__start"))


def draw_mix(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``text`` and more), each row as often as the mix takes it.

    The document at which a source's budget ends is taken whole if more than half of it is
    within. Texts without words cost nothing and are taken once.
    """
    sized = docs.select("doc_id", "source", fingerprint("text").alias("text_key"), word_count("text").alias("words"))
    mixed = mix_sources(sized, F.col("words"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("epochs") + (2 * F.col("extra") > F.col("size")).cast("long"))
    return rows_of(docs, mixed.select("doc_id", "text_key", copies.alias("copies")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("words"))
    return mix_sources(docs, F.col("words")).select("doc_id", "source", "size", "source_size", "target", "taken")
