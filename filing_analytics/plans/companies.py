"""Jobs about companies: financial histories, industry comparison, the product store's audit and links from announcements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_analytics.functions import strip_whitespace
from filing_analytics.operators import figures as FG
from filing_analytics.operators import joins, mentions, rules
from filing_analytics.operators import tables as T
from filing_analytics.operators.skew import keyed_join
from filing_analytics.operators.text import one_per_doc
from filing_analytics.plans import classification
from filing_analytics.plans.sql import file_key_sql, iso_epoch_sql
from filing_analytics.sources import files


def issuer_figure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each issuer's figures by statement item and period, from the latest filing, with a mark where filings disagree."""
    docs, terms, filings = (files.read_table(spark, data_dir, n) for n in ("table_docs", "term_lists", "filing_docs"))
    return FG.figure_history(T.table_figures(docs, rules.classify_statements(classification.rule_bags(docs), terms)), filings)


WINNING_FILINGS_SQL = f"""
SELECT * FROM (SELECT trim("_id"."$oid") AS file_id, src_id, stock_code, industry, {iso_epoch_sql('"time"."$date"')} AS t, stock_name FROM filing_docs)
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY t DESC NULLS LAST, coalesce(src_id, '') DESC, coalesce(stock_name, '') DESC,
        coalesce(stock_code, '') DESC, coalesce(industry, '') DESC) = 1
"""

FIGURE_HISTORY_SQL = f"""
WITH f AS (SELECT g.*, {file_key_sql('g.table_id')} AS file_id FROM ({classification.STATEMENT_FIGURES_SQL}) g
           WHERE stock_code <> '' AND item <> '' AND period <> ''),
one AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY stock_code, label, item, period, file_id ORDER BY table_id, cell_no) = 1),
timed AS (SELECT one.*, w.t FROM one JOIN ({WINNING_FILINGS_SQL}) w USING (file_id))
SELECT stock_code, label, item, period, amount, file_id, count(*) OVER k AS n_filings, min(amount) OVER k <> max(amount) OVER k AS restated
FROM timed WINDOW k AS (PARTITION BY stock_code, label, item, period)
QUALIFY row_number() OVER (PARTITION BY stock_code, label, item, period ORDER BY t DESC NULLS LAST, file_id DESC) = 1
"""


def compare_industry_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each issuer's figures stand among the issuers of its industry."""
    industries = FG.issuer_industries(files.read_table(spark, data_dir, "filing_docs"))
    return FG.compare_peers(issuer_figure_history(spark, data_dir), industries)


INDUSTRY_PEERS_SQL = rf"""
WITH i AS (SELECT stock_code, regexp_replace(industry, '^\s+|\s+$', '', 'g') AS industry FROM ({WINNING_FILINGS_SQL})
           WHERE stock_code IS NOT NULL AND regexp_replace(industry, '^\s+|\s+$', '', 'g') <> ''
           QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY t DESC NULLS LAST, file_id DESC) = 1)
SELECT stock_code, label, item, period, industry, amount, rank() OVER (PARTITION BY industry, label, item, period ORDER BY amount DESC) AS rank,
       count(*) OVER p AS n_peers, median(amount) OVER p AS median
FROM ({FIGURE_HISTORY_SQL}) JOIN i USING (stock_code) WINDOW p AS (PARTITION BY industry, label, item, period)
"""


def reconcile_published_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product store against a fresh classification: what is missing, orphaned, rejected, outdated or current."""
    docs, terms, filings = (files.read_table(spark, data_dir, n) for n in ("table_docs", "term_lists", "filing_docs"))
    fresh = classification.product_records(joins.attach_issuer(classification.main_business_tables(docs, terms), filings))
    return FG.reconcile_products(files.read_table(spark, data_dir, "published_products"), fresh, docs.select(F.col("_id").alias("table_id")))


RECONCILE_SQL = f"""
WITH s AS (SELECT trim(table_id) AS table_id, {{'a': file_id, 'b': stock_name, 'c': stock_code, 'd': table_source, 'e': products, 'f': classify_type}} AS stored
           FROM published_products),
n AS (SELECT trim(table_id) AS table_id, {{'a': file_id, 'b': stock_name, 'c': stock_code, 'd': table_source, 'e': products, 'f': classify_type}} AS fresh
      FROM ({classification.PRODUCT_RECORDS_SQL})),
b AS (SELECT table_id, count(stored) AS n_stored, count(fresh) AS n_fresh, bool_and(stored IS NOT DISTINCT FROM fresh) AS same
      FROM s FULL JOIN n USING (table_id) GROUP BY 1)
SELECT table_id, CASE WHEN n_stored = 0 THEN 'missing' WHEN table_id NOT IN (SELECT trim(_id) FROM table_docs) THEN 'orphan'
                      WHEN n_fresh = 0 THEN 'rejected' WHEN same THEN 'current' ELSE 'outdated' END AS status, n_stored
FROM b
"""


def link_notices_to_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every issuer whose stock name occurs in a notice, and how often."""
    notices = one_per_doc(files.read_table(spark, data_dir, "notices").select("doc_id", F.col("body").alias("text")))
    issuers = files.read_table(spark, data_dir, "filing_docs").select(strip_whitespace("stock_name").alias("name"), "stock_code").where(
        (F.col("name") != "") & (F.col("stock_code") != "")).distinct()
    found = keyed_join(mentions.link_names(notices, issuers), issuers, "name")
    return found.select("doc_id", "stock_code", F.col("name").alias("stock_name"), "mentions")


LINK_NOTICES_SQL = r"""
WITH d AS (SELECT doc_id, min(body) AS body FROM notices GROUP BY 1),
i AS (SELECT DISTINCT regexp_replace(stock_name, '^\s+|\s+$', '', 'g') AS stock_name, stock_code FROM filing_docs),
n AS (SELECT DISTINCT stock_name FROM i WHERE stock_name <> '' AND stock_code <> ''),
h AS (SELECT doc_id, stock_name, pos, pos + length(stock_name) AS stop
      FROM (SELECT doc_id, body, stock_name, unnest(range(1, length(body) + 1)) AS pos FROM d JOIN n ON contains(body, stock_name))
      WHERE substr(body, pos, length(stock_name)) = stock_name),
o AS (SELECT * FROM h WHERE NOT EXISTS (SELECT 1 FROM h l WHERE l.doc_id = h.doc_id AND l.pos <= h.pos AND l.stop >= h.stop
                                         AND length(l.stock_name) > length(h.stock_name)))
SELECT doc_id, stock_code, stock_name, count(*) AS mentions FROM o JOIN i USING (stock_name) WHERE stock_code <> '' GROUP BY ALL
"""
