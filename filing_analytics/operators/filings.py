"""Filing metadata: raw documents and comma-separated lines to flat rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field names of a flat filing, in line order.
FILING_FIELDS = ("file_id", "index_id", "src_id", "title", "type",
                 "stock_name", "stock_code", "industry", "time")

# Fillers of the line repair step: the text of a missing field, the epoch of
# a padded line and the epoch of a placeholder line.
MISSING_TEXT = "errordata"
PADDED_TIME = 1483027200
PLACEHOLDER_TIME = 1480089600

_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"


def iso_epoch_seconds(col: Column) -> Column:
    """Whole epoch seconds of ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text read as UTC.

    Other forms and impossible dates give null. The literal ``Z`` is turned
    into an explicit ``+0000`` offset, so the session time zone plays no part.
    """
    parsed = F.try_to_timestamp(F.concat(F.substring(col, 1, 23), F.lit("+0000")),
                                F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ"))
    return F.when(col.rlike(_ISO_INSTANT), F.unix_seconds(parsed))


def _commas_to_spaces(col: Column) -> Column:
    return F.replace(col, F.lit(","), F.lit(" "))


def normalize_filings(docs: DataFrame) -> DataFrame:
    """Nine flat columns per filing document, time as epoch seconds."""
    file_id = F.col("_id").getField("$oid")
    return docs.select(
        file_id.alias("file_id"),
        F.concat(F.lit("sc_"), file_id).alias("index_id"),
        _commas_to_spaces(F.col("src_id")).alias("src_id"),
        _commas_to_spaces(F.coalesce(F.col("title"), F.lit(""))).alias("title"),
        _commas_to_spaces(F.coalesce(F.col("type"), F.lit(""))).alias("type"),
        F.col("stock_name"),
        F.col("stock_code"),
        _commas_to_spaces(F.coalesce(F.col("industry"), F.lit(""))).alias("industry"),
        iso_epoch_seconds(F.col("time").getField("$date")).alias("time"),
    )


def filing_times(docs: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Filing documents keyed by trimmed object id, with parsed epoch time."""
    return docs.select(
        F.trim(F.col("_id").getField("$oid")).alias("file_id"),
        "src_id", "stock_name", "stock_code",
        iso_epoch_seconds(F.col("time").getField("$date")).alias("time"), *more,
    )


def latest_filing(docs: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """One filing per key: the latest time wins (null or invalid lowest), then the larger src_id.

    ``more`` names further columns of ``docs`` to return.
    """
    rows = filing_times(docs, more)
    order = F.struct(F.coalesce("time", F.lit(-(2 ** 62))).alias("t"),
                     F.coalesce("src_id", F.lit("")).alias("s"),
                     F.coalesce("stock_name", F.lit("")).alias("n"),
                     F.coalesce("stock_code", F.lit("")).alias("c"), *[F.coalesce(c, F.lit("")).alias(c) for c in more])
    best = F.max_by(F.struct("stock_name", "stock_code", "src_id", "time", *more), order)
    return (rows.groupBy("file_id").agg(best.alias("f"))
            .select("file_id", "f.stock_name", "f.stock_code", "f.src_id", "f.time", *[f"f.{c}" for c in more]))


def filings_between(docs: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """The winning filing of each key whose time is in a period, with ``year``, ``type`` and ``industry``.

    ``start`` (included) and ``end`` (excluded) are instants such as
    ``2016-01-01T00:00:00.000Z``; with either, filings without a valid time are
    left out. Rows before ``start`` are skipped in the scan: no such row can
    win over one in the period. A later copy can move a filing out of the
    period, so ``end`` applies to the winners.
    """
    instant = F.col("time").getField("$date")
    if start is not None:
        docs = docs.where(instant >= start)
    filings = latest_filing(docs, ("type", "industry"))
    for bound, inside in ((start, F.col("time") >= iso_epoch_seconds(F.lit(start))), (end, F.col("time") < iso_epoch_seconds(F.lit(end)))):
        if bound is not None:
            filings = filings.where(inside)
    # From the day number, so that the session's time zone plays no part.
    year = F.year(F.date_from_unix_date(F.floor(F.col("time") / 86_400).cast("int")))
    return filings.select("file_id", "stock_code", year.alias("year"),
                          *[_commas_to_spaces(F.coalesce(c, F.lit(""))).alias(c) for c in ("type", "industry")])


def repair_lines(lines: DataFrame, arity: int = 9, min_length: int = 60) -> DataFrame:
    """Split comma-separated filing lines and repair the short and broken ones.

    ``status`` is ``ok`` (exactly ``arity`` fields), ``padded`` (fewer: missing
    text fields get a filler and the time a default) or ``placeholder`` (a
    line of at most ``min_length`` characters or too many fields).
    """
    parts = F.split(F.coalesce(F.col("line"), F.lit("")), ",", -1)
    n = F.size(parts)
    status = (F.when((F.length(F.coalesce(F.col("line"), F.lit(""))) <= min_length) | (n > arity),
                     "placeholder")
              .when(n == arity, "ok").otherwise("padded"))
    out = lines.select("line", parts.alias("_parts"), n.alias("_n"), status.alias("status"))
    cols = []
    for i, name in enumerate(FILING_FIELDS):
        given = F.get(F.col("_parts"), i)
        if name == "time":
            value = (F.when(F.col("status") == "placeholder", F.lit(PLACEHOLDER_TIME))
                     .when(F.col("status") == "padded", F.lit(PADDED_TIME))
                     .otherwise(given.try_cast("bigint"))).cast("bigint")
        elif name in ("file_id", "index_id"):
            value = F.when(F.col("status") == "placeholder", F.lit(None).cast("string")).otherwise(
                F.when(F.col("_n") > i, given).otherwise(F.lit(MISSING_TEXT)))
        else:
            value = F.when(F.col("status") == "placeholder", F.lit(MISSING_TEXT)).otherwise(
                F.when(F.col("_n") > i, given).otherwise(F.lit(MISSING_TEXT)))
        cols.append(value.alias(name))
    return out.select("line", *cols, "status")
