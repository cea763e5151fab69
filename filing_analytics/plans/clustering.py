"""Clustering jobs: k-means over the numeric feature vectors of ``points``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_analytics.operators import clustering as KM
from filing_analytics.session import work_dir
from filing_analytics.sources import files

log = logging.getLogger(__name__)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_table(spark, data_dir, "points")


def kmeans_centres(spark: SparkSession, data_dir: str, k: int = 5, iterations: int = 6,
                   seed: int = 42) -> DataFrame:
    """Centres of k-means with five clusters and six iterations."""
    return KM.centre_table(spark, KM.fit_kmeans(_points(spark, data_dir), k, iterations, seed))


def kmeans_cost_sweep(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (1, 2, 3, 4, 5),
                      iterations: int = 6, seed: int = 42) -> DataFrame:
    """Clustering cost for each k, all of them fitted together."""
    points = _points(spark, data_dir)
    valid = KM.valid_points(points, KM.vector_length(points)).persist()
    try:
        found = KM.sweep_kmeans(valid, ks, iterations, seed)
    finally:
        valid.unpersist()
    return spark.createDataFrame([(k, cost) for k, (_, cost) in found.items()], "k int, cost double")


def cluster_points_kmeans(spark: SparkSession, data_dir: str, k: int = 5, iterations: int = 6,
                          seed: int = 42) -> DataFrame:
    """Whole clustering job: fit, list the centres, assign every point and report the cost."""
    points = _points(spark, data_dir)
    centres = KM.fit_kmeans(points, k, iterations, seed)
    out = work_dir(spark, "clusters")
    KM.centre_table(spark, centres).write.parquet(f"{out}/centres")
    assigned = KM.assign_clusters(points, centres)
    assigned.write.parquet(f"{out}/assigned")
    assigned = spark.read.parquet(f"{out}/assigned")
    KM.clustering_cost(assigned).write.parquet(f"{out}/cost")
    cost = spark.read.parquet(f"{out}/cost").first()
    log.info("k-means cost %.6f over %d points; centres %s", cost["cost"] or 0.0, cost["n"], centres)
    return assigned
