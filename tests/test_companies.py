"""Links from announcements, audits and reports on small made-up rows."""

from filing_analytics.operators import filings
from filing_analytics.operators import graph as GR


def test_suggestions(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 4), (3, 4), (3, 5), (3, 5), (2, 1), (2, 3), (4, 4)], "src bigint, dst bigint")
    got = {tuple(r) for r in GR.suggest_follows(edges, 2).collect()}
    assert got == {(1, 1, 4, 2), (1, 2, 5, 1), (2, 1, 5, 1)}
    # Dealt to many tasks the suggestions stay the same.
    assert {tuple(r) for r in GR.suggest_follows(edges, 2, task_ways=1).collect()} == got


def test_year_is_utc_in_any_time_zone(spark):
    docs = spark.createDataFrame([(("a",), "s", "n", "c", "t", "i", ("2015-12-31T20:00:00.000Z",)), (("b",), "s", "n", "c", "t", "i", ("1969-12-31T23:59:59.000Z",))],
                                 "_id struct<`$oid`: string>, src_id string, stock_name string, stock_code string, type string, industry string, time struct<`$date`: string>")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert {r["file_id"]: r["year"] for r in filings.filings_between(docs).collect()} == {"a": 2015, "b": 1969}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
