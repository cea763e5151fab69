"""Text features of announcements: tokens, counts, TF-IDF, keywords and entities.

Term statistics are ordinary aggregations (partial on the map side), and the
document frequency is joined back to the term counts on the term. Very
frequent terms make that join skewed on the count side only; the frequency
side holds one row per term, so it is broadcast when proven small and
otherwise the hot terms are split off and served by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filing_analytics.functions import java_hash_bucket, lower_tokens, split_nonempty
from filing_analytics.operators.ranking import global_rank, top_per_group
from filing_analytics.operators.skew import keyed_join
from filing_analytics.session import bounded_broadcast

DEFAULT_BUCKETS = 2 ** 20
# Bytes of text whose terms one task counts.
TASK_BYTES = 4 << 20


def one_per_doc(notices: DataFrame) -> DataFrame:
    """Keep one row per doc_id: of differing copies the smallest, text first, so that every use takes the same one."""
    rest = sorted((c for c in notices.columns if c != "doc_id"), key=lambda c: c not in ("text", "body"))
    return notices.groupBy("doc_id").agg(F.min(F.struct(*rest)).alias("copy")).select("doc_id", "copy.*").select(notices.columns)


def tokenize(notices: DataFrame) -> DataFrame:
    """Lower-case white-space tokens of each document's segmented text.

    Documents are dealt to tasks by the size of all texts. A task counts the
    terms of its documents in memory, where they take many times the room of the text.
    """
    tasks = 1 + (notices.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES
    return one_per_doc(notices.select("doc_id", "text")).repartition(tasks, "doc_id").select(
        "doc_id", lower_tokens(F.col("text")).alias("tokens"))


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """Raw term counts per document: ``(doc_id, term, tf)``."""
    return (tokens.select("doc_id", F.explode("tokens").alias("term"))
            .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))


def hashed_counts(tf: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Term counts folded into Java-hash buckets; colliding terms add up."""
    return (tf.select("doc_id", java_hash_bucket(F.col("term"), buckets).alias("bucket"), "tf")
            .groupBy("doc_id", "bucket").agg(F.sum("tf").cast("bigint").alias("count")))


def terms_by_bucket(tokens: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Each document's distinct terms ordered by hash bucket, then term."""
    keyed = F.transform(F.array_distinct("tokens"),
                        lambda t: F.struct(java_hash_bucket(t, buckets).alias("b"), t.alias("t")))
    return tokens.select("doc_id", F.transform(F.array_sort(keyed), lambda x: x["t"]).alias("terms"))


def fit_idf(tf: DataFrame, docs: DataFrame) -> DataFrame:
    """Inverse document frequency ``ln((N + 1) / (df + 1))`` of every term.

    ``N`` is the number of documents in ``docs`` (one row per document,
    including documents without tokens); it enters the plan as a scalar
    subquery, not as a value collected by the caller.
    """
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    return (tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .withColumn("idf", F.log((n_docs + F.lit(1)) / (F.col("df") + F.lit(1)))))


def tf_idf(tf: DataFrame, idf: DataFrame, stored: bool = False) -> DataFrame:
    """``weight = tf * idf``; terms without an IDF (unseen in training) are dropped.

    Very frequent terms are hot keys of the count side; the join splits them
    off (see ``skew.keyed_join``) unless the IDF table is small enough to
    broadcast whole. ``stored`` says that the IDF table is computed already.
    """
    return (keyed_join(tf, idf, "term", "inner", stored=stored)
            .select("doc_id", "term", "tf", "df", (F.col("tf") * F.col("idf")).alias("weight")))


def tfidf_weights(tokens: DataFrame) -> DataFrame:
    """TF-IDF of every term of every document, IDF fitted on the same documents."""
    tf = term_frequencies(tokens)
    return tf_idf(tf, fit_idf(tf, tokens))


def last_document_weights(weights: DataFrame) -> DataFrame:
    """Per term, the weight in the last document containing it (largest doc_id)."""
    return weights.groupBy("term").agg(
        F.max("doc_id").alias("doc_id"),
        F.max_by("weight", "doc_id").alias("weight"))


def top_terms(weights: DataFrame) -> DataFrame:
    """Terms ranked by their weight in the last document containing them."""
    return global_rank(last_document_weights(weights), [F.col("weight").desc(), F.col("term").asc()], "rank")


def document_keywords(weights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-weighted terms of each document (ties by term)."""
    top = top_per_group(weights, ["doc_id"], [F.col("weight").desc(), F.col("term").asc()], k)
    return top.select("doc_id", F.col("rank").cast("int").alias("rank"), "term", "weight")


def entity_entries(term_lists: DataFrame, list_name: str = "entities") -> DataFrame:
    """Distinct trimmed, non-empty entries of the entity dictionary."""
    return (term_lists.where(F.col("name") == list_name)
            .select(F.trim("term").alias("entity")).where(F.col("entity") != "").distinct())


def match_entities(term_weights: DataFrame, entities: DataFrame) -> DataFrame:
    """Pairs of dictionary entry and weighted term where the term is one of the entry's words."""
    words = (entities.select("entity", F.explode(F.array_distinct(
        split_nonempty(F.lower("entity"), r"\s+"))).alias("term")))
    return (term_weights.select("term", "weight").join(bounded_broadcast(words), "term", "inner")
            .select("entity", "term", "weight"))


def match_names(term_weights: DataFrame, entities: DataFrame) -> DataFrame:
    """Dictionary entries equal to the upper-case form of a weighted term."""
    keyed = term_weights.select(F.upper("term").alias("entity"), "weight")
    return (keyed.join(bounded_broadcast(entities), "entity", "inner")
            .groupBy("entity").agg(F.max("weight").alias("weight"))
            .select(F.col("entity").alias("name"), "weight"))


def rank_entities(matches: DataFrame) -> DataFrame:
    """Number matches from 0 by descending weight, ties by entity then term."""
    ranked = global_rank(matches, [F.col("weight").desc(), F.col("entity").asc(), F.col("term").asc()],
                         "level", start=0)
    return ranked.select(F.col("entity").alias("name"), "term", "level")


def clean_notice_body(col: Column) -> Column:
    """Delete, in order: commas and spaces, a-z, digits, ``//``, a dot with up to
    three following characters, and ``? = & :``."""
    out = F.regexp_replace(col, "[, ]", "")
    out = F.regexp_replace(out, "[a-z]", "")
    out = F.regexp_replace(out, "[0-9]", "")
    out = F.regexp_replace(out, "//", "")
    out = F.regexp_replace(out, r"(?s)\..{0,3}", "")
    return F.regexp_replace(out, "[?=&:]", "")


def clean_notices(notices: DataFrame) -> DataFrame:
    """Cleaned body of each document, ready for segmentation."""
    return one_per_doc(notices.select("doc_id", "body")).select(
        "doc_id", clean_notice_body(F.col("body")).alias("cleaned"))
