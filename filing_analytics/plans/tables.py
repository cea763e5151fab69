"""Jobs over extracted table documents: cells, keys, summaries, token bags, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filing_analytics.operators import rules
from filing_analytics.operators import tables as T
from filing_analytics.plans.sql import file_key_sql, java_hash_sql
from filing_analytics.session import work_dir
from filing_analytics.sources import files


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_table(spark, data_dir, "table_docs")


def table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every table with its position, coordinates and text."""
    return T.table_cells(_docs(spark, data_dir))


TABLE_CELLS_SQL = """
SELECT table_id, cell_no::INT AS cell_no, c.row AS "row", c."column" AS "column", c.text AS text,
       c.x AS x, c.y AS y, c.width AS width, c.height AS height
FROM (SELECT DISTINCT trim(_id) AS table_id, data FROM table_docs) d,
     LATERAL (SELECT unnest(range(len(d.data))) AS cell_no, unnest(d.data) AS c)
"""


def derive_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing key and search-index id of every table."""
    return T.derive_keys(_docs(spark, data_dir))


DERIVE_TABLE_KEYS_SQL = f"""
SELECT DISTINCT trim(_id) AS table_id, {file_key_sql('trim(_id)')} AS file_id,
       'jc_' || trim(_id) AS index_id
FROM table_docs
"""


def build_table_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, content fingerprint and both headers per table, also written as a table."""
    summaries = T.table_summaries(_docs(spark, data_dir))
    out = work_dir(spark, "table_summaries")
    summaries.write.parquet(out)
    return spark.read.parquet(out)


TABLE_SUMMARIES_SQL = f"""
SELECT DISTINCT trim(_id) AS table_id, coalesce(title, '') AS table_title,
  CASE WHEN coalesce(len(data), 0) = 0 THEN '0' ELSE
    CAST({java_hash_sql("array_to_string([coalesce(CAST(c.row AS VARCHAR), '') || ':' || coalesce(CAST(c.column AS VARCHAR), '') || ':' || coalesce(c.text, '') FOR c IN data], ';')")} AS VARCHAR) END
    AS table_data_hash,
  coalesce(array_to_string([replace(c.text, ',', '') FOR c IN coalesce(data, []) IF c.row = 0 AND c.text IS NOT NULL], ' '), '')
    AS table_row_title,
  coalesce(array_to_string([replace(c.text, ',', '') FOR c IN coalesce(data, []) IF c.column = 0 AND c.text IS NOT NULL], ' '), '')
    AS table_column_title
FROM table_docs
"""


def quarantine_bad_table_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate table rows: usable rows to the main output, the rest to a quarantine folder."""
    checked = T.quarantine_reasons(_docs(spark, data_dir))
    out = work_dir(spark, "table_validation")
    checked.where(F.col("reason").isNull()).drop("table_id", "reason").write.parquet(f"{out}/valid")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    valid = spark.read.parquet(f"{out}/valid").select(
        T.table_id().alias("table_id"), F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{out}/quarantine").select("table_id", "reason")
    return valid.unionByName(bad)


QUARANTINE_SQL = """
SELECT trim(_id) AS table_id,
  CASE WHEN trim(_id) = '' OR strpos(trim(_id), '_') <= 1 THEN 'bad_id'
       WHEN coalesce(len(data), 0) = 0 THEN 'no_cells' END AS reason
FROM table_docs
"""


def flatten_table_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered tokens of each table (numbers kept), written as token bags."""
    bags = T.flatten_tokens(_docs(spark, data_dir))
    out = work_dir(spark, "token_bags")
    bags.write.parquet(out)
    return spark.read.parquet(out)


TOKEN_BAGS_SQL = r"""
SELECT table_id, tokens, len(tokens)::INT AS n_tokens FROM (
SELECT DISTINCT trim(_id) AS table_id,
  flatten(list_transform(
    list_filter(regexp_split_to_array(
        regexp_replace(concat_ws(' ', title, array_to_string(list_filter([c.text FOR c IN coalesce(data, [])], lambda t: t IS NOT NULL), ' ')),
                       '["\[\]{}>—【】★]', '', 'g'),
        '[,，\s]+'), lambda t: t <> ''),
    lambda t: CASE WHEN t IN ('2012E','2013E','2014E','2015E','2016E') THEN [t, t] ELSE [t] END)) AS tokens
FROM table_docs)
"""


def flatten_table_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label tokens of each table: numbers removed except forecast years."""
    return T.flatten_labels(_docs(spark, data_dir))


def filter_token_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label bags cleaned for rule scoring."""
    return T.filter_bags(T.flatten_labels(_docs(spark, data_dir)))


def _export_pending(spark: SparkSession, data_dir: str) -> tuple[StructType, str]:
    """Write the pending tables as lines; the schema of their JSON part and the folder."""
    fields = ["title", "rowCount", "columnCount", "data"]
    path = f"{data_dir.rstrip('/')}/table_docs.parquet"
    pending = files.scan_collection(spark, path, ["_id", *fields], where=F.col("state") == 0)
    out = work_dir(spark, "pending_export")
    files.key_json_lines(pending, "_id", fields).write.text(out)
    return pending.select(*fields).schema, out


def export_pending_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending tables (state 0) exported as ``key,json`` lines, read back."""
    _, out = _export_pending(spark, data_dir)
    back = files.read_key_json(spark, out)
    return back.select(F.col("key").alias("table_id"), F.col("json").alias("doc_json"))


def read_table_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported lines of the pending tables as typed, nested rows again."""
    schema, out = _export_pending(spark, data_dir)
    return files.read_document_dump(spark, out, schema).withColumnRenamed("key", "table_id")


TABLE_DUMP_SQL = """
SELECT _id AS table_id, title, rowCount, columnCount, data FROM table_docs WHERE state = 0
"""


def load_term_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies, stop lists and dictionary as named lists with occurrence counts."""
    return rules.load_term_lists(files.read_table(spark, data_dir, "term_lists"))


TERM_LISTS_SQL = """
SELECT name, trim(term) AS term, count(*) AS occurrences
FROM term_lists WHERE trim(term) <> '' GROUP BY 1, 2
"""
