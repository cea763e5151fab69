"""Publishing records to a search index as a Spark data source.

Tasks hand their rows to a client in batches of ``batch_size``, which the
client keeps out of sight. When all tasks are done, Spark's commit on the
driver makes the batches of the run searchable at once. Batches of tasks
that failed or ran twice are not named in the commit, so they leave nothing
behind. Records have stable ids; the newest run that sent an id wins.

A live server is reached through any picklable object with the methods of
``IndexClient``. ``ParquetIndex`` is one that keeps the index as Parquet,
with a folder for each run.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StringType, StructField, StructType

from filing_analytics.operators.index import not_matching
from filing_analytics.session import local_path

DEFAULT_BATCH = 10_000


class IndexClient(Protocol):
    def add(self, run: str, batch: pa.Table) -> str:
        """Keep a batch of a run for later and return a name for it."""

    def publish(self, run: str, names: Sequence[str]) -> None:
        """Make the named batches searchable, all at once, and drop the others of the run."""

    def discard(self, run: str) -> None:
        """Drop everything that was added for a run."""


@dataclass(frozen=True)
class ParquetIndex:
    """A search index in Parquet files under ``path``."""
    path: str

    def _folder(self, run: str) -> tuple[fs.FileSystem, str, str]:
        """The file system, where batches of a run wait (readers skip such names), and where they go."""
        local = local_path(self.path)
        system, root = fs.FileSystem.from_uri(self.path) if local is None else (fs.LocalFileSystem(), local)
        return system, f"{root}/_{run}", f"{root}/run={run}"

    def add(self, run: str, batch: pa.Table) -> str:
        system, waiting, _ = self._folder(run)
        system.create_dir(waiting, recursive=True)
        name = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(batch, f"{waiting}/{name}", filesystem=system)
        return name

    def publish(self, run: str, names: Sequence[str]) -> None:
        system, waiting, final = self._folder(run)
        system.create_dir(waiting, recursive=True)
        for file in system.get_file_info(fs.FileSelector(waiting)):
            if file.base_name not in set(names):
                system.delete_file(file.path)
        system.move(waiting, final)

    def discard(self, run: str) -> None:
        system, waiting, _ = self._folder(run)
        if system.get_file_info(waiting).type != fs.FileType.NotFound:
            system.delete_dir(waiting)

    def read(self, spark: SparkSession, schema: StructType, key: str = "id") -> DataFrame:
        """Current records: the one of the newest run for each ``key``."""
        rows = spark.read.schema(StructType([*schema, StructField("run", StringType())])).parquet(self.path)
        rest = [c for c in schema.names if c != key]
        return rows.groupBy(key).agg(F.max_by(F.struct(*rest), "run").alias("r")).select(*[key if c == key else F.col(f"r.{c}") for c in schema.names])


@dataclass
class _Sent(WriterCommitMessage):
    names: list[str]


def _source(client: IndexClient, run: str, batch_size: int) -> type[DataSource]:
    class Writer(DataSourceArrowWriter):
        def write(self, iterator: Iterator[pa.RecordBatch]) -> _Sent:
            names, waiting, rows = [], [], 0
            for batch in iterator:
                while batch.num_rows:
                    part = batch.slice(0, batch_size - rows)
                    batch, rows = batch.slice(part.num_rows), rows + part.num_rows
                    waiting.append(part)
                    if rows == batch_size:
                        names.append(client.add(run, pa.Table.from_batches(waiting)))
                        waiting, rows = [], 0
            if waiting:
                names.append(client.add(run, pa.Table.from_batches(waiting)))
            return _Sent(names)

        def commit(self, messages: list[_Sent | None]) -> None:
            client.publish(run, [name for m in messages if m for name in m.names])

        def abort(self, messages: list[_Sent | None]) -> None:
            client.discard(run)

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return f"index_{run}"

        def writer(self, schema: StructType, overwrite: bool) -> Writer:
            return Writer()

    return Source


def publish(records: DataFrame, client: IndexClient, batch_size: int = DEFAULT_BATCH) -> int:
    """Send ``records`` to the index in one run and return how many there were.

    Readers see all of the run or, if it fails, nothing of it.
    """
    run, sent = f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}", Observation()
    source = _source(client, run, batch_size)
    records.sparkSession.dataSource.register(source)
    records.observe(sent, F.count(F.lit(1)).alias("rows")).write.format(source.name()).mode("append").save()
    return sent.get["rows"]


def delete_where(records: DataFrame, condition: Column, path: str) -> DataFrame:
    """The records of an index for which ``condition`` isn't true, published as a new index at ``path``; the old one stays as it is."""
    index = ParquetIndex(path)
    publish(not_matching(records, condition), index)
    return index.read(records.sparkSession, records.schema)
