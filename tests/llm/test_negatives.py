"""Hard negatives against scoring every pair; all vectors are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from filing_analytics.llm import negatives


def brute(rows, anchors, positives=5, k=10):
    found = set()
    for a, label, v in rows:
        if a not in anchors:
            continue
        scored = [(-int(np.dot(v, w)), b, m) for b, m, w in rows if b != a and len(w) == len(v)]
        for ps, p, _ in sorted(s for s in scored if s[2] == label)[:positives]:
            band = sorted(s for s in scored if s[2] != label and 30 * -ps <= 100 * -s[0] <= 90 * -ps)[:k]
            found |= {(a, p, i + 1, n, -ps, -s) for i, (s, n, _) in enumerate(band)}
    return found


def test_hard_negatives_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(3, 40)) * 60
    rows = [(i, int(i % 3), [int(x) for x in centres[i % 4 % 3] + rng.normal(size=40) * 50]) for i in range(300)]
    # Ties: copies of one vector under several ids; others that are zero, empty, short or alone in their label.
    rows += [(300 + i, i % 3, rows[0][2]) for i in range(12)] + [(320, 0, [0] * 40), (321, 1, []), (322, 1, []), (323, 2, [5]), (330, 9, rows[0][2])]
    odd = [(None, 0, rows[0][2]), (400, None, rows[0][2]), (401, 0, None), (402, 0, [None] * 40), rows[5]]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, vector array<long>, tile string")
    anchors = {r[0] for r in rows if r[0] % 10 == 0}
    got = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, anchor_rows=9, candidate_rows=50)
    assert {tuple(r) for r in got.collect()} == brute(rows, anchors)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold_and_are_narrow():
    rng = np.random.default_rng(4)
    for dims in (1, 64, 100):
        anchors, vectors = (np.floor(rng.normal(size=(n, dims)) * 100) for n in (20, 400))
        low, high = negatives.score_bounds(anchors, *negatives.encode(vectors))
        exact = anchors @ vectors.T
        assert (low <= exact).all() and (exact <= high).all()
        sizes = np.linalg.norm(anchors, axis=1)[:, None] * np.linalg.norm(vectors, axis=1)
        assert np.median((high - low) / np.maximum(sizes, 1)) < 0.6


def test_whole_number_vectors(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)], "v array<float>")
    assert [r[0] for r in rows.select(negatives.integer_vector(F.col("v"))).collect()] == [[128, -1], None, None, None, None, []]
