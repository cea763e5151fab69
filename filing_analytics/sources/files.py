"""File sources and sinks: Parquet tables, delimited text, key-and-JSON dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Positional, unquoted delimited text into typed columns (bad numbers become null)."""
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    parts = F.split(F.col("value"), sep, -1)
    cols = [F.get(parts, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return spark.read.text(path).select(*cols)


def read_vocabulary(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Terms of a space-separated or one-per-line list file as ``(name, term)``; repeats kept."""
    return (spark.read.text(path)
            .select(F.explode(F.split(F.col("value"), r"\s+", -1)).alias("term"))
            .where(F.col("term") != "")
            .select(F.lit(name).alias("name"), "term"))


def key_json_lines(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """One text line per row: the key, a comma, then the fields as a JSON object."""
    return df.select(F.concat(F.col(key), F.lit(","), F.to_json(F.struct(*fields))).alias("value"))


def read_key_json(spark: SparkSession, path: str) -> DataFrame:
    """Split lines of a key, a comma and a JSON object into ``key`` and ``json`` text; a key may hold commas."""
    lines = spark.read.text(path)
    return lines.select(F.regexp_extract("value", r"(?s)^(.*?),\{", 1).alias("key"),
                        F.regexp_extract("value", r"(?s)^.*?,(\{.*)$", 1).alias("json"))


def read_document_dump(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Typed documents from ``key,json`` lines: the key plus the parsed fields."""
    kv = read_key_json(spark, path)
    return kv.select("key", F.from_json("json", schema).alias("doc")).select("key", "doc.*")


def delimited(cols: Sequence[str | Column], sep: str = ",") -> Column:
    """Columns joined into one text line (nulls skipped)."""
    return F.concat_ws(sep, *[F.col(c) if isinstance(c, str) else c for c in cols])


def write_text(df: DataFrame, path: str, cols: Sequence[str | Column], sep: str = ",",
               files: int | None = None, mode: str = "errorifexists") -> None:
    """Write delimited text lines, optionally compacted to ``files`` files.

    Row order is kept within each file; a sorted input keeps its order across
    files, which are numbered in partition order.
    """
    out = df.select(delimited(cols, sep).alias("value"))
    if files:
        out = out.coalesce(files)
    out.write.mode(mode).text(path)


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def scan_collection(spark: SparkSession, path: str, fields: Sequence[str], where: Column | str | None = None,
                    fmt: str = "parquet", schema: StructType | str | None = None,
                    options: dict | None = None) -> DataFrame:
    """Scan a document collection with a field projection and an optional predicate.

    ``fmt`` and ``options`` name any Spark data source (Parquet by default, or
    a document-store connector when one is installed); the projection and the
    predicate are handed to Catalyst, which pushes them into the scan.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if where is not None:
        df = df.where(where)
    return df.select(*fields)


def read_vocabulary_folder(spark: SparkSession, path: str) -> DataFrame:
    """``name, term`` for every term in the text files below ``path``, in folders ``name=<list>/layout=<layout>``.

    Files are read whole, so terms may be divided by any line end. See ``listed_terms`` for the layouts.
    """
    texts = spark.read.schema("value string, name string, layout string").text(path, wholetext=True)
    return listed_terms(texts.withColumnRenamed("value", "content"))


def listed_terms(list_files: DataFrame) -> DataFrame:
    """``name, term`` for every term in vocabulary files given as rows of ``name``, ``layout`` and ``content``.

    A ``one_line`` file separates terms by white space, any other has one
    term per line, which may hold spaces. Repeats are kept, blanks are not.
    """
    between = F.when(F.col("layout") == "one_line", F.lit(r"[ \t\r\n]+")).otherwise(F.lit(r"[\r\n]+"))
    terms = list_files.select("name", F.explode(F.split("content", between)).alias("term"))
    return terms.select("name", F.regexp_replace("term", r"^[ \t]+|[ \t]+\z", "").alias("term")).where(F.col("term") != "")


def rating_fields(lines: DataFrame) -> DataFrame:
    """``line_no, user, item, rating`` from lines of ``user,item,rating``; a field that is missing or malformed is null."""
    fields = F.split("line", ",", -1)

    def number(at: int, pattern: str, kind: str) -> Column:
        text = F.regexp_replace(F.get(fields, F.lit(at)), r"^ +| +\z", "")
        return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(kind))

    whole, decimal = r"[+-]?[0-9]+", r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    rating = number(2, decimal, "double")
    return lines.select("line_no", number(0, whole, "int").alias("user"), number(1, whole, "int").alias("item"),
                        F.when(F.abs(rating) < float("inf"), rating).alias("rating"))


def read_rating_lines(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Typed ratings from text files whose lines hold a line number, ``sep`` and ``user,item,rating``."""
    parts = F.split("value", sep, 2)
    return rating_fields(spark.read.text(path, lineSep="\n").select(F.get(parts, F.lit(0)).try_cast("bigint").alias("line_no"), F.get(parts, F.lit(1)).alias("line")))
