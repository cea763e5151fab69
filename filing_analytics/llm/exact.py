"""Exact deduplication by deterministic block naming."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_analytics.llm.common import SPACES, fingerprint, rows_of, saved, table

# Characters in a block.
BLOCK_CHARS = 8192


def normalized(text: Column | str) -> Column:
    """Text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _seeded(seed: int) -> Callable[[Column], Column]:
    return lambda block: F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _numbered(keys: DataFrame) -> DataFrame:
    """Distinct rows with an integer ``name`` each: sorted within their partition, numbered across partitions."""
    return saved(keys.sortWithinPartitions(*keys.columns).withColumn("name", F.monotonically_increasing_id()))


def text_identities(docs: DataFrame, text: str = "text", block_chars: int = BLOCK_CHARS,
                    hashing: Callable[[int], Callable[[Column], Column]] = _seeded) -> DataFrame:
    """``docs`` without the text, with an identity ``depth, name`` that two rows share only if their normalised texts are equal.

    Texts are cut into blocks of ``block_chars`` characters. Every distinct
    block gets an integer name; then each pair of neighbouring names gets a
    name, and so on until one name is left for a text. Blocks travel to their
    names by a 128-bit hash. That the hash tells all distinct blocks apart is
    checked on the blocks themselves; if it ever doesn't, the next seed is
    taken, so equal names always mean equal text.
    """
    whole = docs.withColumn("__text", normalized(F.col(text)))
    blocks = F.when(F.length("__text") <= block_chars, F.array("__text")).otherwise(
        F.regexp_extract_all("__text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    cut = whole.withColumn("__blocks", blocks)
    seed = 0
    while True:
        key = hashing(seed)
        distinct = (cut.select(F.explode("__blocks").alias("block")).select(key(F.col("block")).alias("key"), "block").distinct()
                    .groupBy("key").agg(F.count(F.lit(1)).alias("blocks")))
        distinct = saved(distinct)
        if distinct.where("blocks > 1").isEmpty():
            break
        seed += 1
    names = _numbered(distinct.select("key"))
    rest = [c for c in docs.columns if c != text]
    rows = saved(cut.select(*rest, F.monotonically_increasing_id().alias("__row"), F.transform("__blocks", key).alias("__keys")))
    parts = rows.select("__row", F.size("__keys").alias("left"), F.posexplode("__keys").alias("at", "key"))
    parts = saved(parts.join(names, "key").select("__row", "left", "at", "name"))
    done, depth = parts.where("left = 1").select("__row", F.lit(0).alias("depth"), "name"), 0
    while not (parts := parts.where("left > 1")).isEmpty():
        depth += 1
        side = lambda odd: F.max(F.when(F.col("at") % 2 == odd, F.col("name")))
        pairs = saved(parts.groupBy("__row", "left", F.floor(F.col("at") / 2).alias("pair")).agg(
            side(0).alias("first"), F.coalesce(side(1), F.lit(-1)).alias("second")))
        names = _numbered(pairs.select("first", "second").distinct())
        parts = saved(pairs.join(names, ["first", "second"]).select(
            "__row", F.ceil(F.col("left") / 2).alias("left"), F.col("pair").alias("at"), "name"))
        done = done.unionByName(parts.where("left = 1").select("__row", F.lit(depth).alias("depth"), "name"))
    return rows.drop("__keys").join(done, "__row")


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text`` and more, which stay but for the text).

    Texts are equal when identical after each run of white space became one
    space; null counts as empty. Adds ``keep_id`` (smallest ``doc_id`` among
    equal texts; null only if all are null), ``group_size`` and ``kept``, true
    for exactly one row of each group, also where a ``doc_id`` repeats.
    """
    named = saved(text_identities(docs.drop("depth", "name", "keep_id", "group_size", "kept")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col("__row").alias("row")))
    groups = named.groupBy("depth", "name").agg(first.alias("__first"), F.count(F.lit(1)).alias("group_size"))
    return (named.join(groups, ["depth", "name"])
            .withColumns({"keep_id": F.col("__first.id"), "kept": F.col("__first.row") == F.col("__row")})
            .drop("depth", "name", "__row", "__first"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    found = exact_copies(docs.select("doc_id", "text", fingerprint("text").alias("text_key")))
    return rows_of(docs, found.where("kept").select("doc_id", "text_key", F.lit(1).alias("copies")))


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, with the document that stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", F.sha2(normalized("text"), 256).alias("text_sha256"))
    return exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
