"""Multinomial naive Bayes on TF-IDF weights, kept as DataFrames.

The model is stored sparsely: per class its prior and ``ln(w_c + V * alpha)``,
and per (class, term) with weight in that class ``ln(w_ct + alpha)``. Because

    score_c(d) = prior_c + sum_t x_dt * (ln(w_ct + alpha) - ln(w_c + V * alpha))

and a term absent from class c contributes ``ln(alpha)``, a document's score
for every class is its base ``prior_c + (ln(alpha) - ln(w_c + V*alpha)) * W_d``
(``W_d`` = its total weight) plus a correction from the sparse terms only.
So prediction joins each document's terms to the classes that contain them,
never to all classes, compares the classes of a document inside one array
expression, and no class-by-vocabulary matrix reaches the driver.
The number of classes is bounded (a label table); it is the only list that
is replicated to every task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filing_analytics.operators.skew import keyed_join
from filing_analytics.operators.text import fit_idf, term_frequencies, tf_idf
from filing_analytics.session import checkpoint_root


@dataclass
class BayesModel:
    """Fitted model: IDF table, class table and sparse class-term table."""
    idf: DataFrame            # term, df, idf
    classes: DataFrame        # label, n_docs, prior, log_norm
    terms: DataFrame          # label, term, log_weight  (ln(w_ct + alpha))
    smoothing: float

    def save(self, path: str) -> None:
        """Write the three tables as Parquet under ``path``."""
        self.idf.write.mode("overwrite").parquet(f"{path}/idf")
        self.classes.write.mode("overwrite").parquet(f"{path}/classes")
        self.terms.write.mode("overwrite").parquet(f"{path}/terms")

    @classmethod
    def load(cls, spark, path: str, smoothing: float = 1.0) -> "BayesModel":
        return cls(spark.read.parquet(f"{path}/idf"), spark.read.parquet(f"{path}/classes"),
                   spark.read.parquet(f"{path}/terms"), smoothing)


def labelled(tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach ``label`` to token rows; ``labels`` is ``(doc_id, label)``."""
    return tokens.join(labels, "doc_id", "inner")


def train_bayes(docs: DataFrame, smoothing: float = 1.0) -> BayesModel:
    """Fit on ``docs`` with ``doc_id``, ``label`` and ``tokens`` (one row per document)."""
    # The term tables are stored in the shared checkpoint folder as they are
    # made, so neither later steps nor predictions run the training plan again.
    checkpoint_root(docs.sparkSession)
    tf = term_frequencies(docs.select("doc_id", "tokens"))
    idf = fit_idf(tf, docs.select("doc_id")).checkpoint(eager=True)
    weights = tf_idf(tf, idf, stored=True).join(docs.select("doc_id", "label"), "doc_id", "inner")
    w_ct = weights.groupBy("label", "term").agg(F.sum("weight").alias("w_ct")).checkpoint(eager=True)
    w_c = w_ct.groupBy("label").agg(F.sum("w_ct").alias("w_c"))
    n_c = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    n_total = docs.select(F.count(F.lit(1))).scalar()
    n_classes = n_c.select(F.count(F.lit(1))).scalar()
    vocab = idf.select(F.count(F.lit(1))).scalar()
    a = F.lit(float(smoothing))
    classes = (n_c.join(w_c, "label", "left")
               .select("label", "n_docs",
                       F.log((F.col("n_docs") + a) / (n_total + n_classes * a)).alias("prior"),
                       F.log(F.coalesce("w_c", F.lit(0.0)) + vocab * a).alias("log_norm")))
    terms = w_ct.select("label", "term", F.log(F.col("w_ct") + a).alias("log_weight"))
    return BayesModel(idf, classes.checkpoint(eager=True), terms, smoothing)


def _class_list(model: BayesModel):
    # The bounded class table as one array value (a scalar subquery), so
    # documents can be paired with every class without a join.
    return model.classes.select(
        F.array_sort(F.collect_list(F.struct("label", "prior", "log_norm")))).scalar()


def model_table(model: BayesModel) -> DataFrame:
    """Dense view: one row per class and vocabulary term with prior and theta."""
    pairs = model.idf.select("term", F.explode(_class_list(model)).alias("c"))
    pairs = pairs.select(F.col("c.label").alias("label"), "term", F.col("c.prior").alias("prior"),
                         F.col("c.log_norm").alias("log_norm"))
    joined = pairs.join(model.terms, ["label", "term"], "left")
    theta = F.coalesce("log_weight", F.lit(math.log(model.smoothing))) - F.col("log_norm")
    return joined.select("label", "term", "prior", theta.alias("theta"))


def predict_bayes(model: BayesModel, docs: DataFrame) -> DataFrame:
    """Most likely class of every document in ``docs`` (``doc_id``, ``tokens``).

    Terms outside the model's vocabulary are ignored; ties go to the smaller
    label. Only (document, class) pairs with a shared term are shuffled; the
    scores of all classes are then compared inside one expression per
    document, so no document-by-class table is ever built.
    """
    tf = term_frequencies(docs.select("doc_id", "tokens"))
    weights = tf_idf(tf, model.idf).select("doc_id", "term", "weight")
    log_a = math.log(model.smoothing)
    total = weights.groupBy("doc_id").agg(F.sum("weight").alias("w_d"))
    sparse = (keyed_join(weights, model.terms, "term", "inner")
              .groupBy("doc_id", "label")
              .agg(F.sum(F.col("weight") * (F.col("log_weight") - F.lit(log_a))).alias("s"))
              .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("label", "s"))).alias("m")))
    scored = (docs.select("doc_id").join(total, "doc_id", "left").join(sparse, "doc_id", "left")
              .withColumn("classes", _class_list(model)))
    candidates = F.transform("classes", lambda c: F.struct(
        (c["prior"] + (F.lit(log_a) - c["log_norm"]) * F.coalesce(F.col("w_d"), F.lit(0.0))
         + F.coalesce(F.try_element_at(F.col("m"), c["label"]), F.lit(0.0))).alias("score"),
        (-c["label"]).alias("neg"), c["label"].alias("label")))
    return scored.select("doc_id", F.array_max(candidates)["label"].alias("label"))


def split_holdout(docs: DataFrame, test_weight: float = 0.1, train_weight: float = 0.9,
                  seed: int = 42) -> DataFrame:
    """Repeatable random split by a seeded hash of ``doc_id`` alone."""
    share = test_weight / (test_weight + train_weight)
    u = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return docs.withColumn("split", F.when(u < share, "test").otherwise("train"))


def accuracy(predicted: DataFrame) -> DataFrame:
    """Share of rows whose ``label`` equals ``category``; null when there are none."""
    return predicted.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("label") == F.col("category"), F.lit(1))).alias("n_correct"),
    ).select("n_test", "n_correct",
             F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")).alias("accuracy"))
