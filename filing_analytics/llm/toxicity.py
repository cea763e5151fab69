"""Toxicity scores from non-negative positive-unlabelled learning."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from filing_analytics.llm.common import saved, table
from filing_analytics.llm.words import span_hashes, text_chunks, word_spans

FEATURES = 1 << 20
# Lengths in bytes of the word beginnings that count as stems.
STEMS = (4, 5, 6)
# Texts that one classifier learns from, of each kind, and classifiers whose scores are averaged.
SAMPLE, CLASSIFIERS = 4000, 3
STEPS, RATE, SHRINKAGE = 300, 0.1, 1e-3
# A feature counts if this many positive texts have it, and this many standard errors more than usual.
LEAST_TEXTS, LEAST_LIFT = 3, 4.0
# Share of toxic texts that is tried first.
GUESS = 0.1
# Logarithm of the odds that a text is toxic, where there is nothing to learn from.
UNKNOWN = -7.0
# One text in HELD_OUT is kept from learning.
HELD_OUT = 5

# Everything but ASCII letters and the bytes of other letters separates words.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first, features, ends`` of the texts from row ``first`` on: hashed distinct words and stems, one text after another."""
    for first, _, data, offsets in text_chunks(texts):
        starts, ends, words = word_spans(data, offsets, _BETWEEN)
        owner = np.repeat(np.arange(len(words) - 1), np.diff(words)).astype(np.int64)
        hashes = [span_hashes(data, starts, np.minimum(ends, starts + n)) for n in (*STEMS, len(data))]
        both = np.unique(np.concatenate([owner * FEATURES + (h % np.uint64(FEATURES)).astype(np.int64) for h in hashes]))
        yield first, both % FEATURES, np.searchsorted(both, np.arange(1, len(words)) * FEATURES)


def fit_non_negative(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Features, their weights and the offset of a logistic classifier, learned without negative examples.

    The risk on negatives is that on unlabelled texts, less the share
    ``prior`` of it that positives cause. Where this estimate falls below
    zero, which only overfitting can do, the step goes the other way. Only
    features clearly more frequent in positive texts get a weight.
    """
    texts = [*positive, *unlabelled]
    feature, owner = np.concatenate([*texts, np.zeros(0, np.int64)]), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    is_positive = np.arange(len(texts)) < len(positive)
    here = np.bincount(feature[is_positive[owner]], minlength=FEATURES)
    usual = (np.bincount(feature[~is_positive[owner]], minlength=FEATURES) + 1) / (len(unlabelled) + 2)
    lift = (here / max(1, len(positive)) - usual) / np.sqrt(usual * (1 - usual) / max(1, len(positive)))
    used = np.flatnonzero((lift > LEAST_LIFT) & (here >= LEAST_TEXTS))
    place = np.full(FEATURES, -1)
    place[used] = np.arange(len(used))
    feature = place[feature]
    feature, owner = feature[feature >= 0], owner[feature >= 0]
    share = np.where(is_positive, prior / max(1, len(positive)), 1 / max(1, len(unlabelled)))
    weights = np.zeros(len(used) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1 if len(used) else 1):
        margin = weights[-1] + np.bincount(owner, weights[feature], len(texts))
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_negative = np.where(is_positive, -share, share)
        by_text = as_negative * chance
        if (as_negative * np.logaddexp(0, margin)).sum() < 0:
            by_text = -by_text
        else:
            by_text = by_text + np.where(is_positive, share * (chance - 1), 0)
        slope = np.append(np.bincount(feature, by_text[owner], len(used)) + SHRINKAGE * weights[:-1], by_text.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    return used, weights[:-1], float(weights[-1])


def estimate_prior(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> float:
    """Share of ``unlabelled`` texts that are like the positive ones, however many positives were labelled.

    A classifier learned from one half scores the other. Above every score the
    positives can't have a larger share of their own than the unlabelled
    texts have room for, so the least ratio of the two shares is the estimate.
    """
    found = []
    for half in (0, 1):
        used, weights, _ = fit_non_negative(positive[half::2], unlabelled[half::2], GUESS)
        by_feature = np.zeros(FEATURES)
        by_feature[used] = weights
        scores, others = (np.array([by_feature[t].sum() for t in texts[1 - half::2]]) for texts in (positive, unlabelled))
        if len(scores) and len(others):
            # Scores that fewer than half of the positives reach say little.
            levels = np.unique(scores[scores <= np.median(scores)])
            found.append(min(((others >= t).sum() + 1) / (len(others) + 1) / (scores >= t).mean() for t in levels))
    return float(np.clip(np.mean(found) if found else 0, 0.001, 0.5))


def held_out(doc_id: str) -> Column:
    """True for the fifth of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT == 0, F.lit(False))


def _fit(prior: float | None) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["toxic", "doc_id"], kind="stable")
        features = [f for _, some, ends in text_features(pa.array(rows["text"], pa.large_string())) for f in np.split(some, ends)[:-1]]
        known = int((~rows["toxic"]).sum())
        positive, unlabelled = features[known:], features[:known]
        used, weights, offset = fit_non_negative(positive, unlabelled, estimate_prior(positive, unlabelled) if prior is None else prior)
        return pd.DataFrame({"feature": np.append(used, -1), "weight": np.append(weights, offset)})
    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> tuple[np.ndarray, float]:
    """Weights of all features, and the offset, averaged over ``CLASSIFIERS`` classifiers.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null; a document with
    several labels is toxic if any says so). Each classifier sees its own random draw of at
    most ``SAMPLE`` confirmed toxic texts and ``SAMPLE`` unlabelled ones,
    none of them held out, and is trained in a task of its own. ``prior`` is the toxic share of all
    documents. Unless given, it is estimated from the unlabelled texts, since
    labelled ones are rarely a fair sample. Without toxic
    examples every text gets the same low score.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = docs.where(F.col("doc_id").isNotNull() & ~held_out("doc_id")).select("doc_id")
    toxic = ids.join(known.where("toxic = 1"), "doc_id", "left_semi")

    def drawn(rows: DataFrame, number: int, is_toxic: bool) -> DataFrame:
        some = rows.orderBy(F.xxhash64(F.lit(number), "doc_id"), "doc_id").limit(SAMPLE)
        return some.distinct().withColumns({"number": F.lit(number), "toxic": F.lit(is_toxic)})

    draws = [drawn(rows, n, is_toxic) for n in range(CLASSIFIERS) for rows, is_toxic in ((toxic, True), (ids, False))]
    sample = draws[0]
    for draw in draws[1:]:
        sample = sample.unionByName(draw)
    # At most 2 * SAMPLE * CLASSIFIERS ids.
    texts = docs.select("doc_id", "text").join(F.broadcast(saved(sample)), "doc_id").dropDuplicates(["doc_id", "number", "toxic"])
    fitted = texts.groupBy("number").applyInPandas(_fit(prior), "feature long, weight double")
    model = fitted.groupBy("feature").agg((F.sum("weight") / CLASSIFIERS).alias("weight")).toPandas()
    weights = np.zeros(FEATURES)
    is_weight = model["feature"] >= 0
    weights[model["feature"][is_weight]] = model["weight"][is_weight]
    return weights, float(model["weight"][~is_weight].sum()) if len(model) else UNKNOWN


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``, the chance from 0 to 1 that the whole ``text`` is toxic.

    Null text is scored like empty text. An input column of that name is replaced.
    """
    docs = docs.drop(name)
    used = np.flatnonzero(model[0])
    sparse, offset = (used, model[0][used]), model[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(FEATURES)
        weights[sparse[0]] = sparse[1]
        for batch in batches:
            margins = [np.zeros(0)]
            for _, features, ends in text_features(batch["text"]):
                sums = np.concatenate([[0], np.cumsum(weights[features])])
                margins.append(np.diff(sums[np.concatenate([[0], ends])]))
            score = 1 / (1 + np.exp(-np.clip(np.concatenate(margins) + offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(name, DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that are more likely toxic than not."""
    return score_toxicity(docs, learn_toxicity(docs, labels), "__toxicity").where("__toxicity < 0.5").select(docs.columns)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn_toxicity(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
