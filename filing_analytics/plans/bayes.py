"""Notice category jobs: naive Bayes training, prediction, naming and hold-out accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_analytics.operators import bayes as NB
from filing_analytics.operators import text as TX
from filing_analytics.session import bounded_broadcast, work_dir
from filing_analytics.sources import files


def notice_documents(notices: DataFrame) -> DataFrame:
    """One row per notice: ``doc_id``, ``category``, ``tokens``."""
    docs = TX.one_per_doc(notices.select("doc_id", "category", "text"))
    return docs.select("doc_id", "category", TX.lower_tokens(F.col("text")).alias("tokens"))


def _labelled(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("category").isNotNull()).withColumnRenamed("category", "label")


def train_notice_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on labelled notices, save it, and list prior and theta per class and term."""
    docs = notice_documents(files.read_table(spark, data_dir, "notices")).persist()
    try:
        model = NB.train_bayes(_labelled(docs))
    finally:
        docs.unpersist()
    path = work_dir(spark, "bayes_model")
    model.save(path)
    return NB.model_table(NB.BayesModel.load(spark, path))


_MODEL_SQL = f"""
WITH docs AS (SELECT DISTINCT doc_id, category AS label, list_filter(regexp_split_to_array(lower(text), '\\s+'), lambda t: t <> '') AS tokens
              FROM notices WHERE category IS NOT NULL),
tf AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(tokens) AS term FROM docs) GROUP BY 1, 2),
nd AS (SELECT count(*) AS n FROM docs),
idf AS (SELECT term, ln((nd.n + 1) / (count(*) + 1)) AS idf FROM tf CROSS JOIN nd GROUP BY term, nd.n),
w AS (SELECT d.label, tf.term, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (term) JOIN docs d USING (doc_id)),
wct AS (SELECT label, term, sum(weight) AS w_ct FROM w GROUP BY 1, 2),
wc AS (SELECT label, sum(w_ct) AS w_c FROM wct GROUP BY 1),
cls AS (SELECT label, count(*) AS n_c FROM docs GROUP BY 1),
v AS (SELECT count(*) AS v FROM idf),
c AS (SELECT count(*) AS c FROM cls),
prior AS (SELECT cls.label, ln((cls.n_c + 1) / (nd.n + c.c)) AS prior, ln(coalesce(wc.w_c, 0) + v.v) AS log_norm
          FROM cls LEFT JOIN wc USING (label) CROSS JOIN nd CROSS JOIN c CROSS JOIN v),
theta AS (SELECT p.label, i.term, p.prior, ln(coalesce(wct.w_ct, 0) + 1) - p.log_norm AS theta
          FROM prior p CROSS JOIN idf i LEFT JOIN wct ON wct.label = p.label AND wct.term = i.term)
"""

BAYES_MODEL_SQL = _MODEL_SQL + "SELECT label, term, prior, theta FROM theta"


def _predict_sql(target: str) -> str:
    return _MODEL_SQL + f""",
tgt AS ({target}),
ttf AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(tokens) AS term FROM tgt) GROUP BY 1, 2),
tw AS (SELECT ttf.doc_id, ttf.term, ttf.tf * idf.idf AS weight FROM ttf JOIN idf USING (term)),
sc AS (SELECT t.doc_id, p.label, p.prior + coalesce(s.s, 0) AS score
       FROM (SELECT DISTINCT doc_id FROM tgt) t CROSS JOIN prior p
       LEFT JOIN (SELECT tw.doc_id, th.label, sum(tw.weight * th.theta) AS s
                  FROM tw JOIN theta th USING (term) GROUP BY 1, 2) s
         ON s.doc_id = t.doc_id AND s.label = p.label)
SELECT doc_id, arg_max(label, (score, -label)) AS label FROM sc GROUP BY 1
"""


def classify_notices_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole classifier job: predict unlabelled notices, name the categories, write text lines."""
    docs = notice_documents(files.read_table(spark, data_dir, "notices")).persist()
    try:
        model = NB.train_bayes(_labelled(docs))
        predicted = NB.predict_bayes(model, docs.where(F.col("category").isNull()))
        names = bounded_broadcast(files.read_table(spark, data_dir, "label_names"))
        named = predicted.join(names, "label", "inner").select("doc_id", "label", "name").checkpoint(eager=True)
    finally:
        docs.unpersist()
    files.write_text(named, work_dir(spark, "notice_categories"), [F.col("doc_id").cast("string"), "name"])
    return named


CLASSIFY_NOTICES_SQL = f"""
SELECT p.doc_id, p.label, n.name FROM ({_predict_sql(
    "SELECT DISTINCT doc_id, list_filter(regexp_split_to_array(lower(text), '\\s+'), lambda t: t <> '') AS tokens "
    "FROM notices WHERE category IS NULL")}) p
JOIN label_names n USING (label)
"""


def name_predicted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of labelled notices mapped to their names; unknown codes give no row."""
    docs = TX.one_per_doc(files.read_table(spark, data_dir, "notices").select("doc_id", "category"))
    names = bounded_broadcast(files.read_table(spark, data_dir, "label_names"))
    return (docs.where(F.col("category").isNotNull())
            .join(names, docs["category"] == names["label"], "inner").select("doc_id", "label", "name"))


NAME_LABELS_SQL = """
SELECT DISTINCT d.doc_id, n.label, n.name FROM notices d JOIN label_names n ON d.category = n.label
"""


def split_labelled_holdout(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled notices split about 90/10 into train and test by a seeded hash of the id."""
    docs = TX.one_per_doc(files.read_table(spark, data_dir, "notices").select("doc_id", "category"))
    return NB.split_holdout(docs.where(F.col("category").isNotNull()), seed=seed).select("doc_id", "split")


def bayes_holdout_accuracy(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Accuracy on the test split of a model fitted on the training split."""
    docs = NB.split_holdout(_labelled(notice_documents(files.read_table(spark, data_dir, "notices"))),
                            seed=seed).persist()
    try:
        model = NB.train_bayes(docs.where(F.col("split") == "train"))
        test = docs.where(F.col("split") == "test")
        predicted = NB.predict_bayes(model, test)
        truth = test.select("doc_id", F.col("label").alias("category"))
        return NB.accuracy(truth.join(predicted, "doc_id", "left")).checkpoint(eager=True)
    finally:
        docs.unpersist()

