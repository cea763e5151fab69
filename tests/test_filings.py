"""Filing normalisation and line repair."""

from filing_analytics.operators import filings as FL


def test_iso_times_to_epoch(spark):
    docs = spark.createDataFrame([
        ({"$oid": "a"}, "s,1", None, "t", "n", "000001", "i,j", {"$date": "2008-12-11T06:30:00.000Z"}),
        ({"$oid": "b"}, "s2", "x,y", None, "n", "000002", None, {"$date": "2016-12-30T00:00:00.000Z"}),
        ({"$oid": "c"}, "s3", "t", "t", "n", "000003", "i", {"$date": "2015-02-30T00:00:00.000Z"}),
        ({"$oid": "d"}, "s4", "t", "t", "n", "000004", "i", {"$date": "2015-02-03"}),
        ({"$oid": "e"}, "s5", "t", "t", "n", "000005", "i", None),
    ], "_id struct<`$oid`:string>, src_id string, title string, type string, stock_name string, "
       "stock_code string, industry string, time struct<`$date`:string>")
    rows = {r.file_id: r for r in FL.normalize_filings(docs).collect()}
    assert rows["a"].time == 1228977000 and rows["b"].time == 1483056000
    assert rows["c"].time is None and rows["d"].time is None and rows["e"].time is None
    assert rows["a"].title == "" and rows["a"].src_id == "s 1" and rows["a"].industry == "i j"
    assert rows["b"].title == "x y" and rows["b"].type == "" and rows["a"].index_id == "sc_a"
    assert rows["a"].stock_code == "000001"


def test_repair_lines(spark):
    ok = ",".join(["f1", "sc_f1", "src", "标题" * 20, "类型", "名称", "000123", "行业", "1305468535"])
    short = ",".join(["f2", "sc_f2", "src", "标题" * 30])
    long = ok + ",extra"
    sixty = "x" * 52 + ",a,b,c,d"  # 60 characters, 5 fields
    bad_time = ok.replace("1305468535", "12x")
    lines = spark.createDataFrame([(ok,), (short,), (long,), (sixty,), ("",), (bad_time,), (ok,)], "line string")
    rows = FL.repair_lines(lines).collect()
    by = [(r.status, r.file_id, r.time) for r in rows]
    assert by.count(("ok", "f1", 1305468535)) == 2
    assert ("padded", "f2", 1483027200) in by
    assert by.count(("placeholder", None, 1480089600)) == 3
    assert ("ok", "f1", None) in by
    padded = [r for r in rows if r.status == "padded"][0]
    assert padded.type == "errordata" and padded.industry == "errordata" and padded.title == "标题" * 30
    placeholder = [r for r in rows if r.status == "placeholder"][0]
    assert placeholder.src_id == "errordata" and placeholder.index_id is None
