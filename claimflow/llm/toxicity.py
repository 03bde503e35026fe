"""Severity of toxic language by cumulative-link ordinal regression on the words and stems of a text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.storage import saved
from claimflow.llm.words import hash_runs, hash_words, slices

#: Labelled documents that the model is fitted on, at most; which ones depends on ``doc_id`` alone.
SAMPLE = 20_000
#: Severity grades: 0 is clean, the others are shares of the toxic documents of growing severity.
GRADES = 4
#: Words count whole and by this many leading bytes, which catches the inflected forms of a stem.
STEMS = (4, 6)
#: How unlikely chance must make a feature's tie to toxic documents (a chi-squared value).
TYPICAL = 20.0


@dataclass(frozen=True)
class SeverityModel:
    """Weights of features, shared by all grades, and the score at which each grade begins."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probabilities that texts with these scores have grade 1, 2, ... or more."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -30, 30)))

    def assess(self, text: Column) -> Column:
        """A struct of ``expected_severity`` (0 to 3) and ``toxic_probability`` for each text."""
        kind = pa.struct([("expected_severity", pa.float64()), ("toxic_probability", pa.float64())])

        def run(texts: pa.Array) -> pa.Array:
            found = [np.zeros((0, len(self.thresholds)))]
            for part in slices(pa.record_batch([texts], ["text"])):
                owners, columns = feature_matrix(part.column("text"), self.words)
                found.append(self.at_least(np.bincount(owners, self.weights[columns], part.num_rows)))
            found = np.concatenate(found)
            return pa.StructArray.from_arrays([pa.array(found.sum(axis=1)), pa.array(found[:, 0])],
                                              fields=list(kind))

        run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        # Marked so that Spark neither moves nor repeats the call.
        return F.arrow_udf(run, "expected_severity double, toxic_probability double").asNondeterministic()(text)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and stems of all texts, and the number of the text that each is from."""
    found = []
    for first in (None, *STEMS):
        words, bounds = hash_words(texts, punctuation=True, first=first)
        found.append(words ^ np.uint64(first or 0))
    return np.concatenate(found), np.tile(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), len(found))


def feature_matrix(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which text has which feature of a sorted vocabulary: row and column numbers, each pair once."""
    words, owners = _features(texts)
    if not len(vocabulary) or not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    columns = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = vocabulary[columns] == words
    return np.divmod(np.unique(owners[known] * len(vocabulary) + columns[known]), len(vocabulary))


def _least_run(texts: pa.Array) -> pa.Array:
    """The least hash of a run of three words of each text; most near-copies share it."""
    least = []
    for part in slices(pa.record_batch([texts], ["text"])):
        words, bounds = hash_words(part.column("text"), punctuation=True)
        least += [hash_runs(words[a:b], min(3, b - a)).min() if b > a else 0 for a, b in zip(bounds, bounds[1:])]
    return pa.array(np.array(least, np.uint64).view(np.int64))


_least_run.__annotations__ = {"texts": pa.Array, "return": pa.Array}


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many clean and how many toxic texts have each feature."""
    for batch in batches:
        for part in slices(batch):
            own, owners = _features(part.column("text"))
            order = np.lexsort((owners, own))
            own, owners = own[order], owners[order]
            once = np.append(True, (own[1:] != own[:-1]) | (owners[1:] != owners[:-1]))[:len(own)]
            own, toxic = own[once], part.column("is_toxic").to_numpy()[owners[once]]
            features, numbers = np.unique(own, return_inverse=True)
            toxic = np.bincount(numbers, toxic, len(features)).astype(np.int64)
            yield pa.record_batch([pa.array(features.view(np.int64)), pa.array(np.bincount(numbers, minlength=len(features)) - toxic),
                                   pa.array(toxic)], ["feature", "clean", "toxic"])


def _typical_features(labelled: DataFrame, clean: int, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Features that toxic and clean texts have in clearly different shares, and whether toxic ones do more."""
    counts = labelled.mapInArrow(_count_features, "feature long, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rest = f"greatest({clean + toxic} - clean - toxic, 1)"
    found = counts.where(f"pow(double(clean) * {toxic} - double(toxic) * {clean}, 2) * {clean + toxic} >= "
                         f"{TYPICAL} * double({clean}) * {toxic} * (clean + toxic) * {rest}").toPandas()
    features = found["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    return features[order], (found["toxic"] * clean > found["clean"] * toxic).to_numpy()[order]


def _fit(owners: np.ndarray, columns: np.ndarray, width: int, grades: np.ndarray,
         steps: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the likelihood of the grades with weights held small, by gradient steps."""
    weights, thresholds = np.zeros(width), np.arange(1.0, GRADES)
    speed = [np.zeros(width), np.zeros(GRADES - 1)]
    scale = [np.full(width, 1e-8), np.full(GRADES - 1, 1e-8)]
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        scores = np.bincount(owners, weights[columns], len(grades))
        above = np.ones((len(grades), GRADES + 1))
        above[:, 1:-1] = sigmoid(scores[:, None] - thresholds)
        above[:, -1] = 0
        slopes = above * (1 - above)
        likely = np.maximum(above[rows, grades] - above[rows, grades + 1], 1e-12)
        upper, lower = slopes[rows, grades] / likely, slopes[rows, grades + 1] / likely
        by_score = (upper - lower) / len(grades)
        by_threshold = np.zeros(GRADES + 1)
        np.add.at(by_threshold, grades, -upper / len(grades))
        np.add.at(by_threshold, grades + 1, lower / len(grades))
        gradients = [np.bincount(columns, by_score[owners], width) - 1e-6 * weights, by_threshold[1:-1]]
        for i, (gradient, values) in enumerate(zip(gradients, (weights, thresholds))):
            speed[i] = 0.9 * speed[i] + 0.1 * gradient
            scale[i] = 0.99 * scale[i] + 0.01 * gradient ** 2
            values += 0.05 * speed[i] / (np.sqrt(scale[i]) + 1e-8) * min(1, 3 * (1 - step / steps))
        thresholds.sort()
    return weights, thresholds


def fit_severity(docs: DataFrame, labels: DataFrame, *, sample: int = SAMPLE) -> SeverityModel:
    """Learn severity from labelled documents (``doc_id``, ``toxic`` 0 or 1).

    Labels say only whether a text is toxic.  A toxic text's grade grows with the number of
    different features of it that are typical of toxic texts.  At most ``sample`` labelled
    documents are used.  Without labels of both kinds, no text is toxic.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(
        F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("is_toxic")).orderBy(
        F.xxhash64("labelled_id"), "labelled_id", "is_toxic").limit(sample)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    # Near-copies count once; else their rare words would pass as typical.
    first = Window.partitionBy("least").orderBy("labelled_id", "text")
    labelled = saved(labelled.withColumn("least", F.arrow_udf(_least_run, "long")("text")).withColumn(
        "copy", F.row_number().over(first)).where("copy = 1").select("labelled_id", "text", "is_toxic"), "labelled")
    counts = dict(labelled.groupBy("is_toxic").count().collect())
    if len(counts) < 2:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES - 1, 30.0))
    features, bad = _typical_features(labelled, counts[0], counts[1])

    def columns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                owners, columns = feature_matrix(part.column("text"), features)
                ends = np.searchsorted(owners, np.arange(part.num_rows + 1))
                yield pa.record_batch([part.column("labelled_id"), part.column("is_toxic"), pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(columns, pa.int32()))], ["labelled_id", "is_toxic", "columns"])

    rows = labelled.mapInArrow(columns_of, "labelled_id long, is_toxic int, columns array<int>").toPandas().sort_values("labelled_id")
    toxic = rows["is_toxic"].to_numpy()
    owners = np.repeat(np.arange(len(rows)), rows["columns"].map(len))
    columns = np.concatenate(rows["columns"].to_list()).astype(np.int64)
    hits = np.bincount(owners, bad[columns], len(toxic))
    limits = np.quantile(hits[toxic == 1], np.arange(1, GRADES - 1) / (GRADES - 1))
    grades = np.where(toxic == 1, 1 + np.searchsorted(limits, hits), 0)
    return SeverityModel(features, *_fit(owners, columns, len(features), grades))


def assess_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Severity of every document: ``doc_id``, ``expected_severity`` (0 to 3), ``toxic_probability``
    and ``kept`` (false for a toxic text).

    A null or empty text is clean.  Repeated rows get equal results.
    """
    found = docs.select("doc_id", fit_severity(docs, labels).assess(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*").withColumn("kept", F.expr("toxic_probability < 0.5"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    return docs.where(fit_severity(docs, labels).assess(F.col("text"))["toxic_probability"] < 0.5)
