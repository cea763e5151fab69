"""Streaming jobs run over a folder of tables until all present input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filing_analytics.session import work_dir
from filing_analytics.streaming import jobs


def _source(data_dir: str, name: str) -> str:
    """A pattern that only the Parquet table ``name`` matches; a stream reads a single file by pattern only."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def stream_search_index_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index kept current from a stream of table documents; the index content afterwards."""
    base = work_dir(spark, "index_stream")
    jobs.start_index_stream(spark, _source(data_dir, "table_docs"), f"{base}/index",
                            f"{base}/checkpoint")
    return jobs.read_index_stream(spark, f"{base}/index")


def stream_company_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company mention counts kept current from a stream of mention lines."""
    base = work_dir(spark, "mention_stream")
    jobs.start_mention_stream(spark, _source(data_dir, "mention_lines"), f"{base}/counts",
                              f"{base}/checkpoint")
    return jobs.read_mention_counts(spark, f"{base}/counts")
