"""Classification job: token bags scored against vocabularies, issuers attached,
product records published and source documents marked done."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_analytics.operators import joins, rules
from filing_analytics.operators import tables as T
from filing_analytics.operators.filings import filings_between
from filing_analytics.plans.sql import (
    BANK_SQL,
    FILTERED_BAGS_SQL,
    GENERAL_SQL,
    LATEST_FILING_SQL,
    SECURITIES_SQL,
    VOCABULARIES,
    file_key_sql,
    rule_features_sql,
)
from filing_analytics.session import work_dir
from filing_analytics.sources import files, stores

DEFAULT_TABLE_SOURCE = joins.DEFAULT_TABLE_SOURCE


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return files.read_table(spark, data_dir, "table_docs"), files.read_table(spark, data_dir, "term_lists")


def rule_bags(table_docs: DataFrame) -> DataFrame:
    """Label bags filtered for rule scoring: ``table_id, tokens, n``."""
    return T.filter_bags(T.flatten_labels(table_docs))


def score_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, k, d and ratio of every table against every business vocabulary."""
    docs, terms = _inputs(spark, data_dir)
    return rules.score_overlap(rule_bags(docs), terms).select("table_id", "name", "n", "k", "d", "ratio")


SCORE_OVERLAP_SQL = f"""
WITH bags AS ({FILTERED_BAGS_SQL}),
names AS (SELECT unnest([{", ".join(f"'{v}'" for v in VOCABULARIES)}]) AS name),
vocab AS (SELECT name, trim(term) AS term, count(*) AS occ FROM term_lists GROUP BY 1, 2),
toks AS (SELECT table_id, unnest(tokens) AS token FROM bags),
m AS (SELECT t.table_id, v.name, sum(v.occ) AS k, count(DISTINCT t.token) AS d
      FROM toks t JOIN vocab v ON trim(t.token) = v.term GROUP BY 1, 2)
SELECT b.table_id, nm.name, b.n::INT AS n, coalesce(m.k, 0)::BIGINT AS k, coalesce(m.d, 0)::INT AS d,
       CASE WHEN b.n = 0 THEN NULL ELSE coalesce(m.k, 0) / b.n END AS ratio
FROM bags b CROSS JOIN names nm LEFT JOIN m ON m.table_id = b.table_id AND m.name = nm.name
"""


def residual_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate product names: distinct tokens outside the general vocabulary and stop list."""
    docs, terms = _inputs(spark, data_dir)
    return rules.residual_terms(rule_bags(docs), terms)


RESIDUAL_TERMS_SQL = f"""
SELECT table_id, residual, r FROM ({rule_features_sql(None, ('general', 'stop_general'))})
"""


def main_business_tables(table_docs: DataFrame, term_lists: DataFrame) -> DataFrame:
    """Main-business tables of ordinary companies, from the table documents and term lists."""
    return rules.classify_general(rule_bags(table_docs), term_lists)


def classify_main_business_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-business tables of ordinary companies with cleaned product names, written as a table."""
    docs, terms = _inputs(spark, data_dir)
    out = work_dir(spark, "main_business")
    main_business_tables(docs, terms).write.parquet(out)
    return spark.read.parquet(out)


def classify_bank_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-business tables of banks."""
    docs, terms = _inputs(spark, data_dir)
    return rules.classify_bank(rule_bags(docs), terms)


def classify_securities_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-business tables of securities firms."""
    docs, terms = _inputs(spark, data_dir)
    return rules.classify_securities(rule_bags(docs), terms)


def classify_statement_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance sheet, income statement and cash flow labels by vocabulary overlap."""
    docs, terms = _inputs(spark, data_dir)
    return rules.classify_statements(rule_bags(docs), terms)


STATEMENT_SQL = f"""
WITH bags AS ({FILTERED_BAGS_SQL}),
vocab AS (SELECT name, term, count(*) AS occ FROM term_lists
          WHERE name IN ('balance_sheet', 'income_statement', 'cash_flow') GROUP BY 1, 2),
toks AS (SELECT table_id, unnest(tokens) AS token FROM bags),
m AS (SELECT t.table_id, v.name, sum(v.occ) AS k FROM toks t JOIN vocab v ON t.token = v.term GROUP BY 1, 2),
s AS (SELECT b.table_id, m.name, b.n::INT AS n, m.k::BIGINT AS k, m.k / b.n AS ratio
      FROM bags b JOIN m USING (table_id) WHERE b.n > 0)
SELECT table_id, CASE name WHEN 'balance_sheet' THEN '资产负债表' WHEN 'income_statement' THEN '利润表'
                 ELSE '现金流量表' END AS label, n, k, ratio
FROM s
WHERE (name = 'balance_sheet' AND ratio > 0.93 AND k > 20 AND n < 55)
   OR (name = 'income_statement' AND ratio > 0.88 AND k > 15 AND n < 50)
   OR (name = 'cash_flow' AND ratio > 0.85 AND k > 15 AND n < 50)
"""


def union_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct union of the general, bank and securities rules."""
    docs, terms = _inputs(spark, data_dir)
    return rules.classify_main_business(rule_bags(docs), terms)


UNION_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT table_id, 'general' AS rule, label, products FROM ({GENERAL_SQL})
  UNION ALL SELECT table_id, 'bank', label, products FROM ({BANK_SQL})
  UNION ALL SELECT table_id, 'securities', label, products FROM ({SECURITIES_SQL}))
"""


def attach_issuer_to_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-business tables with the issuer's file id, stock name and code, written to one output."""
    docs, terms = _inputs(spark, data_dir)
    filings = files.read_table(spark, data_dir, "filing_docs")
    joined = joins.attach_issuer(main_business_tables(docs, terms), filings)
    out = work_dir(spark, "issuer_products")
    joined.write.parquet(out)
    return spark.read.parquet(out)


ATTACH_ISSUER_SQL = f"""
SELECT c.table_id, f.file_id, f.stock_name, f.stock_code, c.label, c.products
FROM ({GENERAL_SQL}) c JOIN ({LATEST_FILING_SQL}) f ON {file_key_sql('c.table_id')} = f.file_id
"""


def product_records(issued: DataFrame, table_source: str = DEFAULT_TABLE_SOURCE) -> DataFrame:
    """Document-store records of classified tables with their issuer."""
    return issued.select(
        "table_id", F.lit(0).alias("state"), "file_id", "stock_name", "stock_code",
        F.lit(table_source).alias("table_source"),
        F.transform("products", lambda p: F.trim(p)).alias("products"),
        F.col("label").alias("classify_type"))


def insert_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product records appended to the document store, read back."""
    docs, terms = _inputs(spark, data_dir)
    filings = files.read_table(spark, data_dir, "filing_docs")
    records = product_records(joins.attach_issuer(main_business_tables(docs, terms), filings))
    store = work_dir(spark, "product_store")
    stores.append_documents(records, store, "table_id")
    return stores.read_documents(spark, store)


PRODUCT_RECORDS_SQL = f"""
SELECT table_id, 0 AS state, file_id, stock_name, stock_code, 'juchao_tables' AS table_source,
       list_transform(products, lambda p: trim(p)) AS products, label AS classify_type
FROM ({ATTACH_ISSUER_SQL})
"""


def table_state_snapshot(table_docs: DataFrame, done: DataFrame) -> DataFrame:
    """Table documents with state 2 where the trimmed id is in ``done`` (``table_id``)."""
    return stores.update_by_key(table_docs, done, F.trim("_id"), "table_id", {"state": F.lit(2)})


def update_table_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """New snapshot of the table documents with classified tables marked done."""
    docs, terms = _inputs(spark, data_dir)
    snap = table_state_snapshot(docs, main_business_tables(docs, terms).select("table_id"))
    out = work_dir(spark, "table_state")
    written = stores.write_snapshot(snap, out)
    return written.select("_id", "title", "rowCount", "columnCount", "state")


UPDATE_STATE_SQL = f"""
SELECT _id, title, rowCount, columnCount,
       CASE WHEN trim(_id) IN (SELECT table_id FROM ({GENERAL_SQL})) THEN 2 ELSE state END AS state
FROM table_docs
"""


def filing_state_snapshot(filing_docs: DataFrame, table_docs: DataFrame) -> DataFrame:
    """Filings with state 2 when they own a done table (state 2), else null."""
    done = (table_docs.where(F.col("state") == 2)
            .select(T.file_key(T.table_id()).alias("table_id")).where(F.col("table_id").isNotNull()))
    marked = stores.update_by_key(filing_docs.withColumn("state", F.lit(None).cast("int")), done,
                                  F.trim(F.col("_id").getField("$oid")), "table_id", {"state": F.lit(2)})
    return marked


def mark_parent_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """New snapshot of the filings with the parents of done tables marked."""
    filings = files.read_table(spark, data_dir, "filing_docs")
    docs = files.read_table(spark, data_dir, "table_docs")
    out = work_dir(spark, "filing_state")
    written = stores.write_snapshot(filing_state_snapshot(filings, docs), out)
    return written.select(F.trim(F.col("_id").getField("$oid")).alias("file_id"), "state")


MARK_PARENTS_SQL = f"""
SELECT trim("_id"."$oid") AS file_id,
  CASE WHEN trim("_id"."$oid") IN (SELECT {file_key_sql('trim(_id)')} FROM table_docs
                                   WHERE state = 2 AND strpos(trim(_id), '_') > 0) THEN 2 END AS state
FROM filing_docs
"""


def publish_products(table_docs: DataFrame, term_lists: DataFrame, filing_docs: DataFrame,
                     out_dir: str, run: str | None = None, published: DataFrame | None = None) -> DataFrame:
    """The whole classification job over pending tables, writing under ``out_dir``.

    Writes the classification, the issuer join, appends product documents to
    ``out_dir/products`` (ids already stored are skipped, so a rerun adds no
    duplicates) and writes a snapshot of the table documents with the
    published tables marked done to ``out_dir/table_docs_marked/<run>``. Every
    run needs a ``run`` name of its own (by default a new one), so the
    next run can read the snapshot of the last. A store that doesn't exist yet
    starts with the records in ``published``, if given. Returns the product store.
    """
    spark = table_docs.sparkSession
    run = run or uuid.uuid4().hex
    if published is not None:
        stores.start_collection(published, f"{out_dir}/products")
    pending = table_docs.where(F.col("state") == 0)
    classified = rules.classify_general(rule_bags(pending), term_lists)
    classified.write.parquet(f"{out_dir}/classified/{run}")
    classified = spark.read.parquet(f"{out_dir}/classified/{run}")
    issued = joins.attach_issuer(classified, filing_docs)
    issued.write.parquet(f"{out_dir}/issued/{run}")
    issued = spark.read.parquet(f"{out_dir}/issued/{run}")
    stores.append_documents(product_records(issued), f"{out_dir}/products", "table_id")
    snapshot = table_state_snapshot(table_docs, issued.select("table_id"))
    snapshot.write.parquet(f"{out_dir}/table_docs_marked/{run}")
    return stores.read_documents(spark, f"{out_dir}/products")


def publish_product_records(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Whole classification job: pending tables to published product records, then marked done.

    Runs that name the same ``store`` share one product store: a rerun after a stop adds only what is missing.
    """
    docs, terms = _inputs(spark, data_dir)
    filings = files.read_table(spark, data_dir, "filing_docs")
    return publish_products(docs, terms, filings, work_dir(spark, "publish_products", store))


def issuer_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issuer stock code: its tables and how many are main-business tables."""
    docs, terms = _inputs(spark, data_dir)
    filings = files.read_table(spark, data_dir, "filing_docs")
    ids = docs.select(T.table_id().alias("table_id"))
    return joins.issuer_table_counts(ids, main_business_tables(docs, terms), filings)


ISSUER_COUNTS_SQL = f"""
WITH t AS (SELECT DISTINCT trim(_id) AS table_id, {file_key_sql('trim(_id)')} AS file_id
           FROM table_docs WHERE strpos(trim(_id), '_') > 0),
c AS ({GENERAL_SQL})
SELECT f.stock_code, count(*) AS n_tables, count(c.table_id) AS n_main_business
FROM t JOIN ({LATEST_FILING_SQL}) f USING (file_id) LEFT JOIN c USING (table_id)
GROUP BY f.stock_code
"""


PUBLISH_PRODUCTS_SQL = PRODUCT_RECORDS_SQL.replace(
    "FROM table_docs", "FROM (SELECT * FROM table_docs WHERE state = 0) AS table_docs")


def issuer_statement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issuer stock code and statement label: how many of its tables carry that label."""
    docs, terms = _inputs(spark, data_dir)
    filings = files.read_table(spark, data_dir, "filing_docs")
    labelled = rules.classify_statements(rule_bags(docs), terms).select("table_id", "label")
    return joins.issuer_label_counts(labelled, filings)


ISSUER_STATEMENT_COUNTS_SQL = f"""
SELECT f.stock_code, s.label, count(*) AS n_tables
FROM ({STATEMENT_SQL}) s JOIN ({LATEST_FILING_SQL}) f ON {file_key_sql('s.table_id')} = f.file_id
GROUP BY 1, 2
"""


def product_records_with_state(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The classification job on a store that holds the products of earlier runs; the whole store afterwards."""
    docs, terms = _inputs(spark, data_dir)
    filings = files.read_table(spark, data_dir, "filing_docs")
    published = files.read_table(spark, data_dir, "published_products")
    return publish_products(docs, terms, filings, work_dir(spark, "known_products", store), published=published)


RECORDS_WITH_STATE_SQL = f"""
SELECT table_id, state, file_id, stock_name, stock_code, table_source, products, classify_type FROM published_products
UNION ALL
SELECT * FROM ({PUBLISH_PRODUCTS_SQL}) WHERE table_id NOT IN (SELECT trim(table_id) FROM published_products)
"""


def product_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which issuers name each product in their main-business tables, and how many share it."""
    docs, terms = _inputs(spark, data_dir)
    filings = files.read_table(spark, data_dir, "filing_docs")
    return joins.shared_products(joins.attach_issuer(main_business_tables(docs, terms), filings))


PRODUCT_ISSUERS_SQL = rf"""
WITH p AS (SELECT DISTINCT table_id, stock_code, regexp_replace(unnest(products), '^\s+|\s+$', '', 'g') AS product
           FROM ({ATTACH_ISSUER_SQL}) WHERE stock_code IS NOT NULL)
SELECT product, stock_code, count(*) AS n_tables, count(*) OVER (PARTITION BY product) AS n_issuers
FROM p WHERE product <> '' GROUP BY 1, 2
"""


def extract_statement_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of the classified financial statements with issuer, item and period, written as a table."""
    docs, terms = _inputs(spark, data_dir)
    filings = files.read_table(spark, data_dir, "filing_docs")
    figures = T.table_figures(docs, rules.classify_statements(rule_bags(docs), terms))
    out = work_dir(spark, "statement_figures")
    joins.add_stock_code(figures, filings).write.parquet(out)
    return spark.read.parquet(out)


STATEMENT_FIGURES_SQL = rf"""
WITH s AS (SELECT table_id, label FROM ({STATEMENT_SQL})),
d AS (SELECT DISTINCT trim(_id) AS table_id, data FROM table_docs WHERE trim(_id) IN (SELECT table_id FROM s)),
c AS (SELECT table_id, no::INT AS cell_no, c.row AS r, c."column" AS k, regexp_replace(c.text, '^\s+|\s+$', '', 'g') AS text
      FROM (SELECT table_id, unnest(range(len(data))) AS no, unnest(data) AS c FROM d)),
heads AS (SELECT *, row_number() OVER (PARTITION BY table_id, r, k ORDER BY cell_no) AS nth FROM c WHERE r = 0 OR k = 0)
SELECT c.table_id, s.label, c.cell_no, f.stock_code, i.text AS item, p.text AS period, replace(c.text, ',', '')::DOUBLE AS amount
FROM c JOIN s USING (table_id)
LEFT JOIN heads i ON i.table_id = c.table_id AND i.k = 0 AND i.r = c.r AND i.nth = 1
LEFT JOIN heads p ON p.table_id = c.table_id AND p.r = 0 AND p.k = c.k AND p.nth = 1
LEFT JOIN ({LATEST_FILING_SQL}) f ON f.file_id = {file_key_sql('c.table_id')}
WHERE c.r > 0 AND c.k > 0 AND regexp_full_match(replace(c.text, ',', ''), '-?[0-9]+(\.[0-9]+)?')
"""


FILING_ACTIVITY = """
SELECT CAST(3 - bit_count(grouping_id()) AS INT) AS level, year, type, industry,
       count(*) AS n_filings, count(DISTINCT stock_code) AS n_issuers
FROM filings GROUP BY ROLLUP (year, type, industry)
"""


def filing_activity_report(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Filings and issuers in total, per year, per type in it, and per industry in that."""
    filings = filings_between(files.read_table(spark, data_dir, "filing_docs"), start, end)
    return files.query_view(filings, "filings", FILING_ACTIVITY)


FILING_ACTIVITY_SQL = r"""
WITH rows AS (
  SELECT trim("_id"."$oid") AS file_id, stock_code, src_id, replace(coalesce(type, ''), ',', ' ') AS type,
    replace(coalesce(industry, ''), ',', ' ') AS industry,
    CASE WHEN regexp_full_match("time"."$date", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
         THEN try_cast(replace("time"."$date", 'Z', '') AS TIMESTAMP) END AS t
  FROM filing_docs),
f AS (SELECT *, year(t) AS year FROM rows
      QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY t DESC NULLS LAST, src_id DESC NULLS LAST) = 1)
SELECT 0 AS level, NULL AS year, NULL AS type, NULL AS industry, count(*) AS n_filings, count(DISTINCT stock_code) AS n_issuers FROM f
UNION ALL SELECT 1, year, NULL, NULL, count(*), count(DISTINCT stock_code) FROM f GROUP BY year
UNION ALL SELECT 2, year, type, NULL, count(*), count(DISTINCT stock_code) FROM f GROUP BY year, type
UNION ALL SELECT 3, year, type, industry, count(*), count(DISTINCT stock_code) FROM f GROUP BY year, type, industry
"""
