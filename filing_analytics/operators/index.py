"""Search-index records built from table summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filing_analytics.functions import remove_index_rejected
from filing_analytics.operators.joins import DEFAULT_TABLE_SOURCE
from filing_analytics.operators.tables import ERROR_HASH

TEXT_FIELDS = ("table_title", "table_row_title", "table_column_title")

INDEX_FIELDS = ("id", "table_id", "table_title", "table_data_hash",
                "table_row_title", "table_column_title", "table_source")

ENRICHED_FIELDS = ("id", "table_id", "src_id", "table_title", "table_source", "table_data_hash",
                   "title", "stockcode", "company", "type", "time", "industry_name", "author",
                   "table_row_title", "table_column_title")


def sanitize_fields(df: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Strip rejected control and non-characters, and every space, from text fields."""
    for name in fields:
        df = df.withColumn(name, remove_index_rejected(F.col(name)))
    return df


def index_records(sanitized: DataFrame, table_source: str = DEFAULT_TABLE_SOURCE,
                  index_prefix: str = "jc_") -> DataFrame:
    """Seven trimmed string fields per table, keyed by ``id``."""
    return sanitized.select(
        F.trim(F.concat(F.lit(index_prefix), "table_id")).alias("id"),
        F.trim("table_id").alias("table_id"),
        *[F.trim(c).alias(c) for c in ("table_title", "table_data_hash",
                                        "table_row_title", "table_column_title")],
        F.trim(F.lit(table_source)).alias("table_source"))


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim spaces from every string column, keeping column order."""
    return df.select(*[F.trim(c.name).alias(c.name) if c.dataType.simpleString() == "string" else F.col(c.name)
                       for c in df.schema.fields])


def not_matching(records: DataFrame, predicate: Column) -> DataFrame:
    """Records for which ``predicate`` is not true (a null outcome keeps the record)."""
    return records.where(~F.coalesce(predicate, F.lit(False)))


def error_records() -> Column:
    """Condition that holds for the error records written for oversized summaries."""
    return F.col("table_data_hash") == F.lit(ERROR_HASH)
