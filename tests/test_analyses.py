"""Groups and ranks of graphs, filing periods, statement figures and tuning, on small hand-made rows."""

import numpy as np
import pytest

from filing_analytics.operators import filings, graph, tables
from filing_analytics.plans import classification


def graph_of(spark, vertices, edges):
    return (spark.createDataFrame([(v, 1.0) for v in vertices], "id long, attr double"),
            spark.createDataFrame([(a, b, 1.0) for a, b in edges], "src long, dst long, weight double"))


def test_components_of_chains_loops_and_lone_vertices(spark):
    chain = [(i + 1, i) if i % 2 else (i, i + 1) for i in range(10, 70)]
    v, e = graph_of(spark, [1, 2, 10], [*chain, (2, 2), (5, 4), (4, 5), (5, 4)])
    got = {r["id"]: r["component"] for r in graph.connected_components(v, e).collect()}
    assert got == {1: 1, 2: 2, 4: 4, 5: 4} | {i: 10 for i in range(10, 71)}
    with pytest.raises(RuntimeError):
        graph.connected_components(v, e, max_iterations=1)
    assert graph.connected_components(v.limit(0), e.limit(0)).count() == 0


def test_pagerank_against_the_linear_solution(spark):
    rng = np.random.default_rng(4)
    edges = [(int(a), int(b)) for a, b in zip(rng.integers(0, 30, 120), rng.integers(0, 12, 120))] + [(3, 3), (3, 4), (3, 4)]
    v, e = graph_of(spark, [40], edges)
    got = {r["id"]: r["rank"] for r in graph.pagerank(v, e).collect()}
    passed = np.zeros((41, 41))
    for a, b in edges:
        passed[b, a] += 1 / sum(x == a for x, _ in edges)
    want = np.linalg.solve(np.eye(41) - 0.85 * passed, np.full(41, 0.15))
    assert set(got) == {40} | {x for edge in edges for x in edge}
    assert all(abs(r - want[i]) <= 0.01 * want[i] for i, r in got.items())
    with pytest.raises(RuntimeError):
        graph.pagerank(v, e, max_iterations=2)


def test_pagerank_of_a_ring_takes_one_round(spark):
    v, e = graph_of(spark, [], [(i, (i + 1) % 50) for i in range(50)])
    assert [r["rank"] for r in graph.pagerank(v, e, max_iterations=1).collect()] == pytest.approx([1.0] * 50)


def test_filings_of_a_period_follow_the_latest_copy(spark):
    row = lambda key, time, code="000001": ((key,), "s", None, "a,b", "n", code, None, (time,))
    docs = spark.createDataFrame([
        row("a", "2015-03-01T00:00:00.000Z"), row("a ", "2016-03-01T00:00:00.000Z"), row("b", "2015-12-31T23:59:59.999Z"),
        row("c", "2015-01-01T00:00:00.000Z"), row("d", None), row("e", "2014-12-31T23:59:59.000Z")],
        "_id struct<`$oid`: string>, src_id string, title string, type string, stock_name string, stock_code string, "
        "industry string, time struct<`$date`: string>")
    found = filings.filings_between(docs, "2015-01-01T00:00:00.000Z", "2016-01-01T00:00:00.000Z").collect()
    assert {(r["file_id"], r["year"], r["type"], r["industry"]) for r in found} == {("b", 2015, "a b", ""), ("c", 2015, "a b", "")}
    assert filings.filings_between(docs).count() == 5


def test_figures_take_the_first_heading(spark):
    cells = [(0, 0, "item"), (0, 1, " 2015 "), (0, 1, "2014"), (1, 0, None), (1, 0, "cash"), (1, 1, " -1,234.50 "), (2, 1, "12%"), (2, 1, "7"), (2, 2, "1.")]
    docs = spark.createDataFrame([("f_1_1 ", [(0.0, 0.0, 0.0, 0.0, *c) for c in cells]), ("f_2_1", [])],
                                 "_id string, data array<struct<x: double, y: double, width: double, height: double, row: int, column: int, text: string>>")
    labels = spark.createDataFrame([("f_1_1", "one"), ("f_1_1", "two")], "table_id string, label string")
    got = {(r["label"], r["cell_no"], r["item"], r["period"], r["amount"]) for r in tables.table_figures(docs, labels).collect()}
    assert got == {(label, *rest) for label in ("one", "two") for rest in ((5, None, "2015", -1234.5), (7, None, "2015", 7.0))}


def test_rerun_on_a_known_store_adds_nothing(spark, small_dir):
    once = classification.product_records_with_state(spark, small_dir, "known-store")
    first = once.count()
    assert classification.product_records_with_state(spark, small_dir, "known-store").count() == first
