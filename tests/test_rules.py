"""Both sides of every classification threshold, on hand-made token bags."""

import pytest

from filing_analytics.operators import rules


def bags(spark, rows):
    return spark.createDataFrame([(tid, toks, len(toks)) for tid, toks in rows], "table_id string, tokens array<string>, n int")


def terms(spark, rows):
    return spark.createDataFrame(rows, "name string, term string")


def bag_with(k_hits, n, word="收入", filler_prefix="x"):
    return [word] * k_hits + [f"{filler_prefix}{i:03d}" for i in range(n - k_hits)]


def test_overlap_counts_pairs_and_repeats(spark):
    t = terms(spark, [("general", "收入"), ("general", " 收入 "), ("general", "成本")])
    b = bags(spark, [("t1", ["收入", "收入", "成本", "其他"]), ("t2", [])])
    out = {(r.table_id, r.name): r for r in rules.score_overlap(b, t, ["general"]).collect()}
    assert out[("t1", "general")].k == 5  # 2 tokens x 2 listed + 1
    assert out[("t1", "general")].d == 2
    assert out[("t1", "general")].ratio == pytest.approx(1.25)
    assert out[("t2", "general")].k == 0 and out[("t2", "general")].ratio is None


@pytest.mark.parametrize("k,n,accepted", [(21, 22, True), (20, 20, False), (55, 55, False), (21, 23, False)])
def test_balance_sheet_threshold(spark, k, n, accepted):
    t = terms(spark, [("balance_sheet", "资产")])
    b = bags(spark, [("t", bag_with(k, n, "资产"))])
    got = rules.classify_statements(b, t).collect()
    assert bool(got) == accepted


@pytest.mark.parametrize("k,n,accepted", [(16, 18, True), (15, 15, False), (50, 50, False), (22, 25, False)])
def test_income_statement_threshold(spark, k, n, accepted):
    t = terms(spark, [("income_statement", "利润")])
    b = bags(spark, [("t", bag_with(k, n, "利润"))])
    assert bool(rules.classify_statements(b, t).collect()) == accepted


@pytest.mark.parametrize("k,n,accepted", [(18, 21, True), (15, 15, False), (50, 50, False), (17, 20, False)])
def test_cash_flow_threshold(spark, k, n, accepted):
    t = terms(spark, [("cash_flow", "现金")])
    b = bags(spark, [("t", bag_with(k, n, "现金"))])
    assert bool(rules.classify_statements(b, t).collect()) == accepted


def general_bag(k, n, r):
    # k vocabulary hits, r distinct residual words, padding with stop words
    toks = ["收入"] * k + [f"产品{i}" for i in range(r)]
    toks += ["合计"] * (n - len(toks))
    return toks


@pytest.mark.parametrize("k,n,r,accepted", [
    (20, 22, 2, True), (38, 40, 2, True), (19, 22, 2, False), (39, 41, 2, False),
    (20, 22, 1, False), (21, 28, 2, False)])
def test_general_rule_threshold(spark, k, n, r, accepted):
    t = terms(spark, [("general", "收入"), ("stop_general", "合计")])
    b = bags(spark, [("t", general_bag(k, n, r))])
    got = rules.classify_general(b, t).collect()
    assert bool(got) == accepted
    if accepted:
        assert got[0].products == [f"产品{i}" for i in range(r)]


def bank_bag(k, n, d, r):
    toks = []
    for i in range(k):
        toks.append(f"存款{i % d}")
    toks += [f"业务{i}" for i in range(max(r - d, 0))]
    toks += ["单位"] * (n - len(toks))
    return toks


@pytest.mark.parametrize("k,n,d,r,accepted", [
    (11, 19, 3, 5, True), (10, 19, 3, 5, False), (11, 19, 2, 4, False), (11, 20, 3, 5, False),
    (27, 48, 3, 24, True), (27, 49, 3, 25, False)])
def test_bank_rule_threshold(spark, k, n, d, r, accepted):
    t = terms(spark, [("bank", f"存款{i}") for i in range(5)] + [("stop_bank", "单位")])
    b = bags(spark, [("t", bank_bag(k, n, d, r))])
    got = rules.classify_bank(b, t).collect()
    assert bool(got) == accepted


@pytest.mark.parametrize("d,accepted", [(3, True), (7, True), (2, False), (8, False)])
def test_securities_rule_threshold(spark, d, accepted):
    t = terms(spark, [("securities", f"经纪{i}") for i in range(10)])
    b = bags(spark, [("t", ["其他"] + [f"经纪{i}" for i in range(d)] + ["经纪0"])])
    got = rules.classify_securities(b, t).collect()
    assert bool(got) == accepted
    if accepted:
        assert got[0].products == [f"经纪{i}" for i in range(d)]


def test_product_cleaning(spark):
    df = spark.createDataFrame([(["一、产品", "五金", "—", "2014", "三六", "产品"],)], "p array<string>")
    assert df.select(rules.clean_products(df.p).alias("c")).first().c == ["、产品", "五金", "产品"]


def test_empty_bag_matches_no_rule(spark):
    t = terms(spark, [("securities", "a"), ("general", "a"), ("bank", "a"), ("balance_sheet", "a")])
    b = bags(spark, [("t", [])])
    assert not rules.classify_securities(b, t).collect()
    assert not rules.classify_general(b, t).collect()
    assert not rules.classify_bank(b, t).collect()
    assert not rules.classify_statements(b, t).collect()
