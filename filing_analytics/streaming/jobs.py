"""Streaming jobs: the search index and company mention counts kept current.

Both read their input table as a file stream (new Parquet files are picked
up as they land) and keep progress in a checkpoint folder, so a restarted
query resumes where it stopped. Outputs are written per micro-batch into a
folder named by the batch id, so a batch replayed after a failure replaces
its own output instead of adding to it; readers take the newest batch per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filing_analytics.operators import index as IX
from filing_analytics.operators import mentions as MN
from filing_analytics.operators import tables as T


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def start_index_stream(spark: SparkSession, source: str, index_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       wait: bool = True) -> StreamingQuery:
    """Upsert seven-field index records of table documents arriving under ``source``."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        records = IX.index_records(IX.sanitize_fields(T.guard_oversize(T.table_summaries(batch))))
        records.write.mode("overwrite").parquet(f"{index_path}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _run(writer.start(), wait)


def read_index_stream(spark: SparkSession, index_path: str) -> DataFrame:
    """Current index: the newest record per id."""
    raw = spark.read.parquet(index_path)
    fields = [c for c in IX.INDEX_FIELDS if c != "id"]
    latest = raw.groupBy("id").agg(F.max_by(F.struct(*fields), "batch_id").alias("r"))
    return latest.select("id", *[F.col(f"r.{c}").alias(c) for c in fields])


def start_mention_stream(spark: SparkSession, source: str, counts_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         wait: bool = True) -> StreamingQuery:
    """Keep company mention counts of lines arriving under ``source`` in a checkpointed state.

    Each batch writes the new counts of the names that occurred in it.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)
    counts = MN.count_items(MN.mention_items(lines, "company", MN.COMPANY_SEPARATOR))

    def changed(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(changed)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _run(writer.start(), wait)


def read_mention_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The newest count of every name, ranked."""
    raw = spark.read.parquet(counts_path)
    return MN.rank_counts(raw.groupBy("name").agg(F.max_by("count", "batch_id").alias("count")))


def compact_index_stream(spark: SparkSession, index_path: str, snapshot_path: str) -> DataFrame:
    """Write the current index (newest record per id) as one snapshot at a new path.

    Readers can switch to the snapshot and the batch folders it covers can be
    retired by their owner; the streaming output itself is never rewritten.
    """
    read_index_stream(spark, index_path).write.mode("errorifexists").parquet(snapshot_path)
    return spark.read.parquet(snapshot_path)
