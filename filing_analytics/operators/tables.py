"""Table documents: keys, cells, headers, fingerprints and token bags.

A table document holds an ``_id`` of the form ``<file_id>_<n>_<m>``, a title
and a list of positioned cells. The document store may export a table more
than once, so every per-table result is computed row by row first and only
then reduced to one row per trimmed table id: the shuffle that removes the
copies then moves small summaries or token arrays, not whole documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filing_analytics.functions import delete_chars, java_hash, split_nonempty, strip_whitespace
from filing_analytics.operators.skew import keyed_join
from filing_analytics.session import checkpoint_root

# Forecast-year tokens that the classifier counts twice in a token bag.
FORECAST_YEARS = ("2012E", "2013E", "2014E", "2015E", "2016E")

# Characters deleted from table text before it is cut into tokens.
TOKEN_NOISE = ('"', "[", "]", "{", "}", ">", "—", "【", "】", "★")

# Token separators: ASCII and full-width commas, and white space.
TOKEN_SEPARATORS = r"[,，\s]+"

# Title, hash and headers written when a summary is too long for the index.
ERROR_TEXT = "error_data"
ERROR_HASH = "-1902946765"


def table_id(col: str = "_id") -> Column:
    """Table id: the stored id trimmed of spaces."""
    return F.trim(F.col(col))


def file_key(col: Column) -> Column:
    """The filing key of a table id: the part before the first ``_``; null without ``_``."""
    return F.when(F.instr(col, "_") > 0, F.substring_index(col, "_", 1))


def one_per_table(df: DataFrame, key: str = "table_id") -> DataFrame:
    """Keep one row per table id (copies of a re-exported table are interchangeable)."""
    return df.dropDuplicates([key])


def table_cells(tables: DataFrame) -> DataFrame:
    """One row per cell of every table, in stored order (``cell_no`` from 0).

    Only documents whose id repeats are shuffled; the ids alone tell which.
    """
    docs = tables.select(table_id().alias("table_id"), "data")
    repeated = docs.groupBy("table_id").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    marked = keyed_join(docs, repeated, "table_id", "left")
    copies = one_per_table(marked.where(F.col("_copies").isNotNull()))
    return _cells(marked.where(F.col("_copies").isNull()).unionByName(copies))


def _cells(docs: DataFrame) -> DataFrame:
    return (docs.select("table_id", F.posexplode("data").alias("cell_no", "cell"))
            .select("table_id", F.col("cell_no").cast("int").alias("cell_no"),
                    "cell.row", "cell.column", "cell.text", "cell.x", "cell.y",
                    "cell.width", "cell.height"))


def derive_keys(tables: DataFrame, index_prefix: str = "jc_") -> DataFrame:
    """Filing key and search-index id of every table id."""
    ids = one_per_table(tables.select(table_id().alias("table_id")))
    return ids.select("table_id", file_key(F.col("table_id")).alias("file_id"),
                      F.concat(F.lit(index_prefix), "table_id").alias("index_id"))


def _header(cells: Column, axis: str) -> Column:
    picked = F.filter(cells, lambda c: (c[axis] == 0) & c["text"].isNotNull())
    return F.coalesce(
        F.array_join(F.transform(picked, lambda c: F.replace(c["text"], F.lit(","), F.lit(""))), " "),
        F.lit(""))


def content_hash(cells: Column) -> Column:
    """Java hash of ``row:column:text`` of every cell joined by ``;``, as text."""
    payload = F.array_join(
        F.transform(cells, lambda c: F.concat(
            F.coalesce(c["row"].cast("string"), F.lit("")), F.lit(":"),
            F.coalesce(c["column"].cast("string"), F.lit("")), F.lit(":"),
            F.coalesce(c["text"], F.lit("")))),
        ";")
    return F.when(F.coalesce(F.size(cells), F.lit(0)) <= 0, F.lit("0")).otherwise(
        java_hash(payload).cast("string"))


def table_summaries(tables: DataFrame) -> DataFrame:
    """Title, content fingerprint, first-row text and first-column text per table."""
    rows = tables.select(
        table_id().alias("table_id"),
        F.coalesce(F.col("title"), F.lit("")).alias("table_title"),
        content_hash(F.col("data")).alias("table_data_hash"),
        _header(F.col("data"), "row").alias("table_row_title"),
        _header(F.col("data"), "column").alias("table_column_title"),
    )
    return one_per_table(rows)


def quarantine_reasons(tables: DataFrame) -> DataFrame:
    """Reason a table row cannot be used (``bad_id``, ``no_cells``) or null."""
    tid = table_id()
    bad_id = (tid == "") | (F.instr(tid, "_") <= 1)
    no_cells = F.coalesce(F.size("data"), F.lit(0)) <= 0
    reason = F.when(bad_id, "bad_id").when(no_cells, "no_cells")
    return tables.select("*", tid.alias("table_id"), reason.alias("reason"))


def _texts(tables: DataFrame) -> Column:
    # Title and cell texts joined by a space: the separator is itself a token
    # boundary and no deleted character, so per-text processing is preserved.
    return F.concat_ws(" ", F.col("title"), F.col("data.text"))


def _raw_tokens(tables: DataFrame) -> Column:
    return split_nonempty(delete_chars(_texts(tables), TOKEN_NOISE), TOKEN_SEPARATORS)


def flatten_tokens(tables: DataFrame, forecast_years: Sequence[str] = FORECAST_YEARS) -> DataFrame:
    """Ordered tokens of each table, numbers kept; forecast years emitted twice."""
    years = F.array(*[F.lit(y) for y in forecast_years])
    doubled = F.flatten(F.transform(
        _raw_tokens(tables),
        lambda t: F.when(F.array_contains(years, t), F.array(t, t)).otherwise(F.array(t))))
    rows = tables.select(table_id().alias("table_id"), doubled.alias("tokens"))
    return one_per_table(rows).withColumn("n_tokens", F.size("tokens"))


def flatten_labels(tables: DataFrame, forecast_years: Sequence[str] = FORECAST_YEARS) -> DataFrame:
    """Label tokens: digits, dots and percent signs removed except in forecast years."""
    years = F.array(*[F.lit(y) for y in forecast_years])
    cleaned = F.transform(
        _raw_tokens(tables),
        lambda t: F.when(F.array_contains(years, t), t).otherwise(F.regexp_replace(t, r"[0-9.%]", "")))
    rows = tables.select(table_id().alias("table_id"),
                         F.filter(cleaned, lambda t: t != F.lit("")).alias("tokens"))
    return one_per_table(rows)


def filter_bags(bags: DataFrame, min_len: int = 2) -> DataFrame:
    """Delete ``-`` and ``>`` from tokens and drop tokens shorter than ``min_len``."""
    kept = F.filter(F.transform("tokens", lambda t: F.regexp_replace(t, "[->]", "")),
                    lambda t: F.length(t) >= min_len)
    return bags.select("table_id", kept.alias("tokens")).withColumn("n", F.size("tokens"))


def guard_oversize(summaries: DataFrame, title_limit: int = 80, header_limit: int = 220) -> DataFrame:
    """Turn summaries too long for the index into kept error records."""
    too_long = ((F.length("table_title") > title_limit)
                | (F.length("table_row_title") > header_limit)
                | (F.length("table_column_title") > header_limit))
    flagged = summaries.withColumn("_too_long", F.coalesce(too_long, F.lit(False)))
    bad = F.col("_too_long")
    return flagged.select(*[
        (F.when(bad, F.lit(ERROR_TEXT)).otherwise(F.col(c)).alias(c)
         if c in ("table_title", "table_row_title", "table_column_title")
         else F.when(bad, F.lit(ERROR_HASH)).otherwise(F.col(c)).alias(c) if c == "table_data_hash"
         else F.col(c))
        for c in summaries.columns])


def table_figures(tables: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every number in the body of the labelled tables with the item of its row and the period of its column.

    ``labelled`` is ``(table_id, label)``; a table with several labels counts
    for each. The first row and column hold the headings. Thousands commas are
    dropped; cells with anything else than a plain number give no row. Only
    labelled tables are taken apart.
    """
    checkpoint_root(tables.sparkSession)
    labels = labelled.groupBy("table_id").agg(F.collect_set("label").alias("labels")).checkpoint(eager=True)
    wanted = keyed_join(tables.select("_id", "data", table_id().alias("table_id")), labels, "table_id", stored=True)
    # The cells of a table are in one task already, so neither window moves them.
    cells = _cells(one_per_table(wanted)).where(F.col("row").isNotNull() & F.col("column").isNotNull())

    def heading(along: str, across: str) -> Column:
        here = F.when(F.col(across) == 0, F.col("cell_no"))
        return strip_whitespace(F.min_by(F.struct("text"), here).over(Window.partitionBy("table_id", along))["text"])

    number = F.replace(strip_whitespace("text"), F.lit(","), F.lit(""))
    figures = cells.withColumns({"item": heading("row", "column"), "period": heading("column", "row"), "number": number}).where(
        (F.col("row") > 0) & (F.col("column") > 0) & F.col("number").rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"))
    return keyed_join(figures, labels, "table_id", stored=True).select(
        "table_id", F.explode("labels").alias("label"), "cell_no", "item", "period", F.col("number").cast("double").alias("amount"))
