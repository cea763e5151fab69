"""Document collections behind a client, read as a Spark data source that hands filters to the client.

A document store is reached through any picklable object with the methods of
``CollectionClient``. Spark asks it for the documents that match the
filters it can push down, and only for the wanted fields; filters that the
client can't apply stay with Spark. ``ParquetCollection`` is such a
client for a folder of Parquet files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition,
                                    IsNotNull, IsNull, LessThan, LessThanOrEqual)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filing_analytics.session import local_path

# How Spark's filters are named to a client.
COMPARISONS = {EqualTo: "=", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<=", In: "in", IsNull: "is null", IsNotNull: "is not null"}


@dataclass(frozen=True)
class Condition:
    """A comparison of a field, such as ``state = 0``; ``value`` is None for the two null tests."""
    field: str
    comparison: str
    value: Any = None


class CollectionClient(Protocol):
    def applies(self, condition: Condition) -> bool:
        """True if the store can select by this condition exactly as Spark would."""

    def parts(self, conditions: Sequence[Condition]) -> Sequence[Any]:
        """Parts of the collection that tasks can read on their own, such as key ranges."""

    def read(self, part: Any, fields: Sequence[str], conditions: Sequence[Condition]) -> Iterable[pa.RecordBatch]:
        """The ``fields`` of the documents in a part that meet all conditions."""


@dataclass(frozen=True)
class ParquetCollection:
    """Documents in Parquet files under ``path``, one part for each file."""
    path: str

    def applies(self, condition: Condition) -> bool:
        return "." not in condition.field

    def parts(self, conditions: Sequence[Condition]) -> Sequence[str]:
        return ds.dataset(local_path(self.path) or self.path, format="parquet").files

    def read(self, part: str, fields: Sequence[str], conditions: Sequence[Condition]) -> Iterable[pa.RecordBatch]:
        tests = {"=": pc.equal, ">": pc.greater, ">=": pc.greater_equal, "<": pc.less, "<=": pc.less_equal, "in": lambda f, v: f.isin(list(v)),
                 "is null": lambda f, _: f.is_null(), "is not null": lambda f, _: f.is_valid()}
        chosen = None
        for c in conditions:
            test = tests[c.comparison](ds.field(c.field), c.value)
            chosen = test if chosen is None else chosen & test
        return ds.dataset(part, format="parquet").to_batches(columns=list(fields), filter=chosen)


def _source(client: CollectionClient, name_: str) -> type[DataSource]:
    class Reader(DataSourceReader):
        def __init__(self, schema: StructType):
            self.schema, self.conditions = schema, []

        def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
            for f in filters:
                known = type(f) in COMPARISONS and len(f.attribute) == 1
                condition = Condition(f.attribute[0], COMPARISONS[type(f)], getattr(f, "value", None)) if known else None
                if condition and client.applies(condition):
                    self.conditions.append(condition)
                else:
                    yield f

        def partitions(self) -> Sequence[InputPartition]:
            return [InputPartition(part) for part in client.parts(self.conditions)]

        def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
            wanted = to_arrow_schema(self.schema)
            for batch in client.read(partition.value, self.schema.names, self.conditions):
                yield from pa.Table.from_batches([batch]).select(self.schema.names).cast(wanted).to_batches()

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return name_

        def reader(self, schema: StructType) -> Reader:
            return Reader(schema)

    return Source


def scan(spark: SparkSession, client: CollectionClient, schema: StructType | str, where: Column | str | None = None) -> DataFrame:
    """Documents of a collection with the fields of ``schema``; ``where`` goes to the store as far as it can apply it.

    ``where`` may use only fields of ``schema``. Sets the session to hand filters to Python data sources.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    source = _source(client, f"collection_{uuid.uuid4().hex}")
    spark.dataSource.register(source)
    found = spark.read.format(source.name()).schema(schema).load()
    return found if where is None else found.where(where)
