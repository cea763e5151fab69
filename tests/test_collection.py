"""Filters and fields reach the client of a document collection."""

import json

import pyarrow as pa
from pyspark.sql import functions as F

from filing_analytics.sources import collection


def noting_client(path):
    class NotingClient(collection.ParquetCollection):
        """Writes down what it is asked for."""

        def applies(self, condition):
            return condition.comparison != "<" and super(NotingClient, self).applies(condition)

        def read(self, part, fields, conditions):
            with open(f"{self.path}-notes", "a") as notes:
                notes.write(json.dumps([list(fields), [(c.field, c.comparison, c.value) for c in conditions]]) + "\n")
            return super(NotingClient, self).read(part, fields, conditions)

    return NotingClient(path)


def test_filters_and_fields_reach_the_store(spark, tmp_path):
    rows = [(i, i % 3 if i % 7 else None, f"t{i}", [i, None]) for i in range(60)]
    docs = spark.createDataFrame(rows, "id long, state int, title string, cells array<int>")
    docs.repartition(3).write.parquet(f"{tmp_path}/docs")
    client = noting_client(f"{tmp_path}/docs")
    where = (F.col("state") == 0) & (F.col("id") >= 5) & (F.col("id") < 50) & (F.length("title") == 3)
    got = collection.scan(spark, client, "id long, state int, title string", where)
    assert sorted(tuple(r) for r in got.collect()) == sorted(r[:3] for r in rows if r[1] == 0 and 10 <= r[0] < 50)
    asked = [json.loads(line) for line in open(f"{tmp_path}/docs-notes")]
    assert len(asked) == 3
    for fields, conditions in asked:
        assert fields == ["id", "state", "title"]
        assert ["state", "=", 0] in conditions and ["id", ">=", 5] in conditions and all(c[1] != "<" for c in conditions)


def test_nulls_lists_and_no_filter(spark, tmp_path):
    docs = spark.createDataFrame([(1, None, [1]), (2, "a", None), (3, "b", [])], "id int, name string, cells array<int>")
    docs.write.parquet(f"{tmp_path}/docs")
    client = collection.ParquetCollection(f"file://{tmp_path}/docs")
    read = lambda where=None: sorted(r["id"] for r in collection.scan(spark, client, "id long, name string, cells array<int>", where).collect())
    assert read() == [1, 2, 3] and read("name is null") == [1] and read("name in ('a', 'c')") == [2] and read("name <> 'a'") == [3]
    assert pa.types.is_int64(collection.scan(spark, client, "id long").toArrow().schema.field("id").type)
