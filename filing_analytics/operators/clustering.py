"""K-means over numeric feature vectors with Spark ML, and nearest-centre scoring.

Centres are a model: ``k`` small vectors. Scoring a point against them is an
array expression evaluated inside the JVM (the centres travel inside the
plan as one constant array), so assigning points needs no join and no
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_length(points: DataFrame) -> int:
    """Length that most of the vectors without nulls have (ties: the shorter); vectors of other lengths are left out."""
    whole = points.where((F.size("features") > 0) & ~F.exists("features", lambda x: x.isNull()))
    common = whole.groupBy(F.size("features").alias("dim")).count().orderBy(F.col("count").desc(), "dim").first()
    return common["dim"] if common else 0


def valid_points(points: DataFrame, dim: int) -> DataFrame:
    """Points whose vector has ``dim`` elements and no null."""
    ok = (F.size("features") == dim) & ~F.exists("features", lambda x: x.isNull())
    return points.where(ok)


def centres_literal(centres: Sequence[Sequence[float]]) -> Column:
    """Centres as one constant array column (the model travels inside the plan)."""
    return F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])


def _squared_distances(features: Column, centres: Column) -> Column:
    return F.transform(centres, lambda c: F.aggregate(
        F.zip_with(features, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))


def assign_clusters(points: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Nearest centre of each point (ties to the lower index) and the squared distance."""
    d = _squared_distances(F.col("features"), centres_literal(centres))
    scored = valid_points(points, len(centres[0])).select("id", d.alias("_d"))
    best = F.array_min("_d")
    return scored.select("id", (F.array_position("_d", best) - 1).cast("int").alias("cluster"),
                         best.alias("dist_sq"))


def clustering_cost(assigned: DataFrame) -> DataFrame:
    """Number of points and sum of squared distances to their centres."""
    return assigned.agg(F.count(F.lit(1)).alias("n"), F.sum("dist_sq").alias("cost"))


def total_deviation(points: DataFrame, dim: int) -> float:
    """Sum of squared distances of the points from their mean (the k = 1 cost)."""
    ok = valid_points(points, dim)
    means = ok.select(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(dim)]).first()
    centre = [[means[f"m{i}"] for i in range(dim)]]
    return float(clustering_cost(assign_clusters(ok, centre)).first()["cost"] or 0.0)


def fit_kmeans(points: DataFrame, k: int = 5, iterations: int = 6, seed: int = 42,
               dim: int | None = None) -> list[list[float]]:
    """Fit k-means on the valid points (cached across iterations) and return the centres."""
    if dim is None:
        dim = vector_length(points)
    if k == 1:
        ok = valid_points(points, dim)
        means = ok.select(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(dim)]).first()
        return [[float(means[f"m{i}"]) for i in range(dim)]]
    vectors = valid_points(points, dim).select(array_to_vector("features").alias("features")).persist()
    try:
        model = KMeans(k=k, maxIter=iterations, seed=seed, featuresCol="features").fit(vectors)
        return [[float(v) for v in c] for c in model.clusterCenters()]
    finally:
        vectors.unpersist()


def first_centres(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` rows of ``sample``, each drawn with a chance that grows with its squared distance from those before (k-means++)."""
    rng = np.random.default_rng((seed, k))
    chosen = [sample[rng.integers(len(sample))]]
    for _ in range(1, k):
        far = np.min([((sample - c) ** 2).sum(axis=1) for c in chosen], axis=0)
        chosen.append(sample[rng.choice(len(sample), p=far / far.sum()) if far.sum() else rng.integers(len(sample))])
    return np.array(chosen)


def _moves(models: dict[int, np.ndarray]) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For each model and centre of a task's points: how many are nearest to it, their sum and squared distances."""
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, costs = ({k: np.zeros(k) for k in models} for _ in range(2))
        sums = {k: np.zeros_like(centres) for k, centres in models.items()}
        for batch in batches:
            if not len(batch):
                continue
            points = np.stack(batch["features"].to_numpy())
            for k, centres in models.items():
                distance = np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)
                nearest = distance.argmin(axis=1)
                counts[k] += np.bincount(nearest, minlength=k)
                costs[k] += np.bincount(nearest, distance.min(axis=1), k)
                np.add.at(sums[k], nearest, points)
        yield pd.DataFrame([(k, i, counts[k][i], costs[k][i], sums[k][i]) for k in models for i in range(k)],
                           columns=["k", "cluster", "n", "cost", "sums"])
    return run


def sweep_kmeans(points: DataFrame, ks: Sequence[int], iterations: int = 6, seed: int = 42, sample_rows: int = 10_000) -> dict[int, tuple[np.ndarray, float]]:
    """Centres and cost of k-means for every number of clusters in ``ks``; one scan of ``points`` serves all of them in each iteration.

    ``points`` has ``features`` without nulls, all of one length. First centres are drawn from
    ``sample_rows`` points with the least hashes; everything else is computed
    over all points. Only sums for each centre come to the caller. A centre that loses all points stays where it is.
    Without points there are no centres and the cost is zero.
    """
    sample = points.select("features").orderBy(F.xxhash64(F.lit(seed), "features")).limit(sample_rows).toPandas()["features"]
    if not len(sample):
        return {k: (np.zeros((0, 0)), 0.0) for k in ks}
    models = {k: first_centres(np.stack(sample.to_numpy()), k, seed) for k in ks}
    for turn in range(iterations + 1):
        parts = points.select("features").mapInPandas(_moves(models), "k int, cluster int, n double, cost double, sums array<double>")
        by_value = parts.select("k", "cluster", "n", "cost", F.posexplode("sums").alias("at", "value"))
        found = by_value.groupBy("k", "cluster", "at").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), F.sum("value").alias("value")).toPandas()
        costs = found[found["at"] == 0].groupby("k")["cost"].sum()
        if turn == iterations:
            return {k: (models[k], float(costs[k])) for k in ks}
        for k, cluster, at, n, value in found[["k", "cluster", "at", "n", "value"]].itertuples(index=False):
            if n:
                models[k][cluster, at] = value / n


def centre_table(spark, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Centres as ``cluster, centre`` rows."""
    return spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centres)],
                                 "cluster int, centre array<double>")
