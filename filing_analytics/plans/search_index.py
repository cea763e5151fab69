"""Search-index job: table summaries, filing metadata, size guard, cleaning and publishing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_analytics.operators import filings as FL
from filing_analytics.operators import index as IX
from filing_analytics.operators import joins
from filing_analytics.operators import tables as T
from filing_analytics.plans.sql import file_key_sql, iso_epoch_sql
from filing_analytics.plans.tables import TABLE_SUMMARIES_SQL
from filing_analytics.session import work_dir
from filing_analytics.sources import files, index, stores

log = logging.getLogger(__name__)


def _summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.table_summaries(files.read_table(spark, data_dir, "table_docs"))


def normalize_filing_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw filing documents as nine flat columns, written as one flat row per filing."""
    flat = FL.normalize_filings(files.read_table(spark, data_dir, "filing_docs"))
    out = work_dir(spark, "filings_flat")
    flat.write.parquet(out)
    return spark.read.parquet(out)


NORMALIZE_FILINGS_SQL = f"""
SELECT "_id"."$oid" AS file_id, 'sc_' || "_id"."$oid" AS index_id, replace(src_id, ',', ' ') AS src_id,
       replace(coalesce(title, ''), ',', ' ') AS title, replace(coalesce(type, ''), ',', ' ') AS type,
       stock_name, stock_code, replace(coalesce(industry, ''), ',', ' ') AS industry,
       {iso_epoch_sql('"time"."$date"')} AS time
FROM filing_docs
"""


def repair_filing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated filing lines split into nine fields, short ones padded, broken ones replaced."""
    return FL.repair_lines(files.read_table(spark, data_dir, "filing_lines"))


def _field_sql(i: int) -> str:
    return f"(CASE WHEN n > {i} THEN p[{i + 1}] ELSE 'errordata' END)"


REPAIR_LINES_SQL = f"""
WITH s AS (SELECT line, string_split(coalesce(line, ''), ',') AS p,
                  len(string_split(coalesce(line, ''), ',')) AS n,
                  CASE WHEN length(coalesce(line, '')) <= 60 OR len(string_split(coalesce(line, ''), ',')) > 9
                       THEN 'placeholder' WHEN len(string_split(coalesce(line, ''), ',')) = 9 THEN 'ok'
                       ELSE 'padded' END AS status
           FROM filing_lines)
SELECT line,
  CASE WHEN status = 'placeholder' THEN NULL ELSE {_field_sql(0)} END AS file_id,
  CASE WHEN status = 'placeholder' THEN NULL ELSE {_field_sql(1)} END AS index_id,
  {", ".join(f"CASE WHEN status = 'placeholder' THEN 'errordata' ELSE {_field_sql(i)} END AS {name}"
             for i, name in enumerate(["src_id", "title", "type", "stock_name", "stock_code", "industry"], start=2))},
  CASE WHEN status = 'placeholder' THEN 1480089600 WHEN status = 'padded' THEN 1483027200
       ELSE TRY_CAST(p[9] AS BIGINT) END AS time,
  status
FROM s
"""


def enriched_records(table_docs: DataFrame, filing_lines: DataFrame) -> DataFrame:
    """Fifteen-field records: summaries joined to the first repaired filing line per key."""
    return joins.enrich_summaries(T.table_summaries(table_docs), FL.repair_lines(filing_lines))


def enrich_table_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-field search records: summaries joined to the first repaired filing line per key."""
    rec = enriched_records(files.read_table(spark, data_dir, "table_docs"),
                           files.read_table(spark, data_dir, "filing_lines"))
    out = work_dir(spark, "enriched")
    rec.write.parquet(out)
    return spark.read.parquet(out)


ENRICH_SQL = f"""
WITH f AS (
  SELECT trim(file_id) AS file_id, src_id, title, type, stock_name, stock_code, industry, time
  FROM ({REPAIR_LINES_SQL}) WHERE file_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trim(file_id) ORDER BY time IS NULL, time, coalesce(line, '')) = 1),
s AS ({TABLE_SUMMARIES_SQL})
SELECT 'jc_' || s.table_id AS id, s.table_id, f.src_id, s.table_title, 'juchao_tables' AS table_source,
       s.table_data_hash, f.title, f.stock_code AS stockcode, f.stock_name AS company, f.type, f.time,
       f.industry AS industry_name, f.stock_name AS author, s.table_row_title, s.table_column_title
FROM s JOIN f ON {file_key_sql('s.table_id')} = f.file_id
"""


def guard_oversize_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries too long for the index turned into kept error records."""
    return T.guard_oversize(_summaries(spark, data_dir))


GUARD_SQL = f"""
SELECT table_id,
  CASE WHEN bad THEN 'error_data' ELSE table_title END AS table_title,
  CASE WHEN bad THEN '-1902946765' ELSE table_data_hash END AS table_data_hash,
  CASE WHEN bad THEN 'error_data' ELSE table_row_title END AS table_row_title,
  CASE WHEN bad THEN 'error_data' ELSE table_column_title END AS table_column_title
FROM (SELECT *, (length(table_title) > 80 OR length(table_row_title) > 220
                 OR length(table_column_title) > 220) AS bad FROM ({TABLE_SUMMARIES_SQL}))
"""

_REJECTED_SQL = "'[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x{FDD1}-\\x{FDEE}\\x{FFFE}\\x{FFFF} ]'"


def _clean_sql(col: str) -> str:
    return f"regexp_replace({col}, {_REJECTED_SQL}, '', 'g')"


def sanitize_index_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded summaries with rejected characters and spaces removed from the text fields."""
    return IX.sanitize_fields(T.guard_oversize(_summaries(spark, data_dir)))


SANITIZE_SQL = f"""
SELECT table_id, {_clean_sql('table_title')} AS table_title, table_data_hash,
       {_clean_sql('table_row_title')} AS table_row_title, {_clean_sql('table_column_title')} AS table_column_title
FROM ({GUARD_SQL})
"""


def index_records(table_docs: DataFrame) -> DataFrame:
    """Seven-field index records of the table documents."""
    return IX.index_records(IX.sanitize_fields(T.guard_oversize(T.table_summaries(table_docs))))


def publish_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole index job: records sent to the index in batches, then the index content read back.

    The number of records sent is stored beside the index, in ``<index>-sent``.
    """
    target, records = index.ParquetIndex(work_dir(spark, "search_index")), index_records(files.read_table(spark, data_dir, "table_docs"))
    sent = index.publish(records, target)
    log.info("sent %d index records to %s", sent, target.path)
    spark.range(1).select(F.lit(sent).cast("long").alias("sent")).write.mode("append").parquet(f"{target.path}-sent")
    return target.read(spark, records.schema)


INDEX_RECORDS_SQL = f"""
SELECT trim('jc_' || table_id) AS id, trim(table_id) AS table_id, trim(table_title) AS table_title,
       trim(table_data_hash) AS table_data_hash, trim(table_row_title) AS table_row_title,
       trim(table_column_title) AS table_column_title, 'juchao_tables' AS table_source
FROM ({SANITIZE_SQL})
"""


def delete_index_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index after its error records of oversized summaries were deleted."""
    target, records = index.ParquetIndex(work_dir(spark, "search_index")), index_records(files.read_table(spark, data_dir, "table_docs"))
    index.publish(records, target)
    return index.delete_where(target.read(spark, records.schema), IX.error_records(), work_dir(spark, "search_index"))


DELETE_INDEX_SQL = f"""
SELECT * FROM ({INDEX_RECORDS_SQL}) WHERE NOT coalesce(table_data_hash = '-1902946765', false)
"""


def collect_filings_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All filings sharing each summarised table's key, sorted."""
    return joins.collect_filings(_summaries(spark, data_dir), files.read_table(spark, data_dir, "filing_docs"))


def wide_column_cells(summaries: DataFrame) -> DataFrame:
    """Summaries unpivoted to four cells of family ``cf`` per table."""
    return stores.to_cells(summaries, "table_id", "cf",
                           ["table_title", "table_data_hash", "table_row_title", "table_column_title"])


def write_wide_column_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries stored as wide-column cells (UTF-8 bytes), read back."""
    path = work_dir(spark, "wide_column")
    stores.write_wide_column(wide_column_cells(_summaries(spark, data_dir)), path)
    return stores.read_wide_column(spark, path).select("row_key", "family", "qualifier", "value")


WIDE_CELLS_SQL = f"""
SELECT table_id AS row_key, 'cf' AS family, q.qualifier, q.value
FROM ({TABLE_SUMMARIES_SQL}) s,
LATERAL (SELECT unnest(['table_title', 'table_data_hash', 'table_row_title', 'table_column_title']) AS qualifier,
                unnest([s.table_title, s.table_data_hash, s.table_row_title, s.table_column_title]) AS value) q
"""


def insert_summary_partition(spark: SparkSession, data_dir: str, partition: str = "p1") -> DataFrame:
    """Summaries appended into one static partition of a partitioned catalog table, read back."""
    location = work_dir(spark, "summary_table")
    name = "summaries_" + location.rsplit("/", 1)[-1][:12]
    return stores.insert_partition(_summaries(spark, data_dir), name, location, "part", partition)


PARTITION_SQL = f"SELECT *, 'p1' AS part FROM ({TABLE_SUMMARIES_SQL})"


def publish_enriched_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched records guarded, cleaned, trimmed and sent to the index; the index read back."""
    rec = enriched_records(files.read_table(spark, data_dir, "table_docs"),
                           files.read_table(spark, data_dir, "filing_lines"))
    cleaned = IX.trim_strings(IX.sanitize_fields(T.guard_oversize(rec)))
    target = index.ParquetIndex(work_dir(spark, "enriched_index"))
    sent = index.publish(cleaned, target)
    log.info("sent %d enriched index records to %s", sent, target.path)
    return target.read(spark, cleaned.schema).select(*IX.ENRICHED_FIELDS)


PUBLISH_ENRICHED_SQL = f"""
WITH e AS ({ENRICH_SQL}),
g AS (SELECT * REPLACE (
        CASE WHEN bad THEN 'error_data' ELSE table_title END AS table_title,
        CASE WHEN bad THEN '-1902946765' ELSE table_data_hash END AS table_data_hash,
        CASE WHEN bad THEN 'error_data' ELSE table_row_title END AS table_row_title,
        CASE WHEN bad THEN 'error_data' ELSE table_column_title END AS table_column_title)
      FROM (SELECT *, (length(table_title) > 80 OR length(table_row_title) > 220
                       OR length(table_column_title) > 220) AS bad FROM e))
SELECT trim(id) AS id, trim(table_id) AS table_id, trim(src_id) AS src_id,
       trim({_clean_sql('table_title')}) AS table_title, trim(table_source) AS table_source,
       trim(table_data_hash) AS table_data_hash, trim(title) AS title, trim(stockcode) AS stockcode,
       trim(company) AS company, trim(type) AS type, time, trim(industry_name) AS industry_name,
       trim(author) AS author, trim({_clean_sql('table_row_title')}) AS table_row_title,
       trim({_clean_sql('table_column_title')}) AS table_column_title
FROM g
"""

COLLECT_FILINGS_SQL = f"""
WITH s AS (SELECT table_id, {file_key_sql('table_id')} AS file_id FROM ({TABLE_SUMMARIES_SQL})),
f AS ({NORMALIZE_FILINGS_SQL})
SELECT s.table_id, count(*)::INT AS n_filings,
       list({{'src_id': f.src_id, 'title': f.title, 'time': f.time}}
            ORDER BY f.src_id ASC NULLS FIRST, f.title ASC NULLS FIRST, f.time ASC NULLS FIRST) AS filings
FROM s JOIN f ON s.file_id = f.file_id
GROUP BY s.table_id
"""
