"""Naive Bayes, ALS and k-means: agreement with Spark ML and the stated laws."""

import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import functions as F

from filing_analytics.operators import bayes as NB
from filing_analytics.operators import clustering as KM
from filing_analytics.plans import bayes, clustering


def test_bayes_matches_spark_ml(spark):
    rows = [(1, 2, ["a", "b", "a"]), (2, 2, ["a", "c"]), (3, 11, ["d", "e"]), (4, 11, ["d", "b", "e"]),
            (5, 7, ["f", "a"]), (6, 7, ["f"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, label int, tokens array<string>")
    model = NB.train_bayes(docs)
    tests = spark.createDataFrame([(10, ["a", "b"]), (11, ["d", "zz"]), (12, ["f", "f"]), (13, [])],
                                  "doc_id bigint, tokens array<string>")
    ours = {r.doc_id: r.label for r in NB.predict_bayes(model, tests).collect()}

    cv = CountVectorizer(inputCol="tokens", outputCol="tf").fit(docs)
    idf = IDF(inputCol="tf", outputCol="features").fit(cv.transform(docs))
    codes = sorted({r[1] for r in rows})
    index = {c: float(i) for i, c in enumerate(codes)}
    train = idf.transform(cv.transform(docs)).withColumn(
        "y", F.create_map(*[x for c in codes for x in (F.lit(c), F.lit(index[c]))])[F.col("label")])
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial", labelCol="y", featuresCol="features").fit(train)
    pred = nb.transform(idf.transform(cv.transform(tests)))
    theirs = {r.doc_id: codes[int(r.prediction)] for r in pred.collect()}
    assert ours == theirs

    table = {(r.label, r.term): (r.prior, r.theta) for r in NB.model_table(model).collect()}
    for i, c in enumerate(codes):
        assert math.isclose(table[(c, "a")][0], nb.pi[i], rel_tol=1e-9)
        for j, term in enumerate(cv.vocabulary):
            assert math.isclose(table[(c, term)][1], nb.theta.toArray()[i][j], rel_tol=1e-9)


def test_holdout_split_is_repeatable_and_near_share(spark):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")
    a = {r.doc_id: r.split for r in NB.split_holdout(docs, seed=7).collect()}
    b = {r.doc_id: r.split for r in NB.split_holdout(docs, seed=7).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert 0.07 <= share <= 0.13


def test_bayes_accuracy_beats_majority(spark, data_root):
    d = f"{data_root}/sf0.01"
    acc = bayes.bayes_holdout_accuracy(spark, d).first()
    labelled = spark.read.parquet(f"{d}/notices.parquet").where("category IS NOT NULL").dropDuplicates(["doc_id"])
    split = NB.split_holdout(labelled.select("doc_id", "category"))
    top = split.where("split = 'train'").groupBy("category").count().orderBy(F.desc("count")).first().category
    baseline = split.where("split = 'test'").select(F.avg((F.col("category") == top).cast("double"))).first()[0]
    assert acc.n_test > 0 and acc.accuracy > baseline


def test_kmeans_laws(spark, small_dir):
    points = spark.read.parquet(f"{small_dir}/points.parquet")
    total = KM.total_deviation(points, 8)
    sweep = {r.k: r.cost for r in clustering.kmeans_cost_sweep(spark, small_dir).collect()}
    assert sweep[1] == pytest.approx(total, rel=1e-6)
    assert all(c <= total * (1 + 1e-9) for c in sweep.values())
    assigned = clustering.cluster_points_kmeans(spark, small_dir)
    assert assigned.agg(F.sum("dist_sq")).first()[0] <= total


def test_assign_clusters_nearest_and_ties(spark):
    pts = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [5.0, 5.0]), (4, [None, 1.0]), (5, [1.0])],
                                "id bigint, features array<double>")
    got = {r.id: (r.cluster, r.dist_sq) for r in KM.assign_clusters(pts, [[0.0, 0.0], [2.0, 0.0], [5.0, 5.0]]).collect()}
    assert got == {1: (0, 0.0), 2: (0, 1.0), 3: (2, 0.0)}
