"""Table-document operators on hand-made documents."""

from filing_analytics.functions import java_hash
from filing_analytics.operators import tables as T

SCHEMA = ("_id string, title string, rowCount int, columnCount int, state int, "
          "data array<struct<x:double,y:double,width:double,height:double,row:int,column:int,text:string>>")


def cell(row, column, text):
    return (0.0, 0.0, 1.0, 1.0, row, column, text)


def docs(spark):
    # Made-up table documents for the test, with noise characters and odd ids.
    return spark.createDataFrame([
        ("f1_4_0", "营业收入", 2, 2, 0, [cell(0, 0, "项目"), cell(0, 1, "收入"), cell(1, 0, "茶叶"), cell(1, 1, "12.5")]),
        (" f1_4_0 ", "营业收入", 2, 2, 0, [cell(0, 0, "项目"), cell(0, 1, "收入"), cell(1, 0, "茶叶"), cell(1, 1, "12.5")]),
        ("f2_1_1", None, 1, 3, None, [cell(1, 0, "{a,b}"), cell(1, 1, "【注】★2014E"), cell(1, 2, "2017E"),
                                       cell(1, 3, None), cell(2, 0, "1,234.5%")]),
        ("noid", "标题", 0, 0, 2, []),
        ("f3_0_0", "空表", 0, 0, 0, None),
    ], SCHEMA)


def test_keys_and_headers(spark):
    d = docs(spark)
    keys = {r.table_id: (r.file_id, r.index_id) for r in T.derive_keys(d).collect()}
    assert keys["f1_4_0"] == ("f1", "jc_f1_4_0") and keys["noid"] == (None, "jc_noid")
    s = {r.table_id: r for r in T.table_summaries(d).collect()}
    assert len(s) == 4
    assert s["f1_4_0"].table_row_title == "项目 收入" and s["f1_4_0"].table_column_title == "项目 茶叶"
    assert s["f2_1_1"].table_title == "" and s["f2_1_1"].table_row_title == ""
    assert s["noid"].table_data_hash == "0" and s["f3_0_0"].table_data_hash == "0"
    payload = "0:0:项目;0:1:收入;1:0:茶叶;1:1:12.5"
    expected = spark.createDataFrame([(payload,)], "p string").select(java_hash("p").cast("string")).first()[0]
    assert s["f1_4_0"].table_data_hash == expected


def test_tokens_and_labels(spark):
    d = docs(spark)
    tokens = {r.table_id: r.tokens for r in T.flatten_tokens(d).collect()}
    assert tokens["f2_1_1"] == ["a", "b", "注2014E", "2017E", "1", "234.5%"]
    assert tokens["f1_4_0"] == ["营业收入", "项目", "收入", "茶叶", "12.5"]
    assert tokens["noid"] == ["标题"] and tokens["f3_0_0"] == ["空表"]
    forecast = spark.createDataFrame([("f4_0_0", None, 1, 2, 0, [cell(0, 0, "2014E"), cell(0, 1, "2017E")])], SCHEMA)
    assert T.flatten_tokens(forecast).first().tokens == ["2014E", "2014E", "2017E"]
    labels = T.flatten_labels(forecast).first().tokens
    assert labels == ["2014E", "E"]
    bags = {r.table_id: (r.tokens, r.n) for r in T.filter_bags(T.flatten_labels(d)).collect()}
    assert bags["f1_4_0"] == (["营业收入", "项目", "收入", "茶叶"], 4)
    assert bags["f2_1_1"] == (["注E"], 1)


def test_quarantine_reasons(spark):
    got = sorted((r.table_id, r.reason) for r in T.quarantine_reasons(docs(spark)).collect())
    assert got == [("f1_4_0", None), ("f1_4_0", None), ("f2_1_1", None), ("f3_0_0", "no_cells"),
                   ("noid", "bad_id")]


def test_guard_boundaries(spark):
    s = spark.createDataFrame([("a", "t" * 80, "1", "r" * 220, ""), ("b", "t" * 81, "2", "", ""),
                               ("c", "", "3", "", "c" * 221)],
                              "table_id string, table_title string, table_data_hash string, "
                              "table_row_title string, table_column_title string")
    got = {r.table_id: (r.table_title[:5], r.table_data_hash) for r in T.guard_oversize(s).collect()}
    assert got == {"a": ("ttttt", "1"), "b": ("error", "-1902946765"), "c": ("error", "-1902946765")}
