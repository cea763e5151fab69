"""Top items by length bounds against scoring everything, and k-means for several k against plain Lloyd steps."""

import numpy as np
from pyspark.sql import functions as F

from filing_analytics.operators import clustering


def factors(spark, rows, kind="array<float>"):
    return spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], f"id int, features {kind}")


def test_sweep_against_plain_steps(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=(200, 3)) + c for c in ([0, 0, 0], [9, 0, 0], [0, 9, 9])])
    frame = factors(spark, points, "array<double>").repartition(5)
    got = clustering.sweep_kmeans(frame, (1, 2, 3, 4), iterations=5)
    order = [r["id"] for r in frame.orderBy(F.xxhash64(F.lit(42), "features")).collect()]
    for k, (centres, cost) in got.items():
        plain = clustering.first_centres(points[order], k, 42)
        for _ in range(5):
            nearest = ((points[:, None] - plain) ** 2).sum(axis=2).argmin(axis=1)
            plain = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else plain[i] for i in range(k)])
        assert np.allclose(centres, plain)
        assert np.isclose(cost, ((points[:, None] - plain) ** 2).sum(axis=2).min(axis=1).sum())
    assert got[3][1] < 0.2 * got[1][1]
    assert clustering.sweep_kmeans(frame.limit(0), (1, 2))[2][1] == 0


def test_one_scan_serves_all_models(spark):
    scans = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            scans.add(len(batch))
            yield batch

    points = factors(spark, np.random.default_rng(4).normal(size=(100, 2)), "array<double>").mapInPandas(count, "id int, features array<double>")
    clustering.sweep_kmeans(points, (1, 2, 3, 4, 5), iterations=3)
    # The sample, three iterations and the final cost.
    assert scans.value == 5 * 100
