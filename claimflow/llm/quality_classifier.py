"""Text quality by co-training a classifier of the content and one of the metadata."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.quality_rules import measure
from claimflow.llm.storage import saved
from claimflow.llm.words import mix

#: Labelled documents that the classifiers are fitted on, at most.
SAMPLE = 20_000
#: Rounds in which the classifiers label documents for each other.
ROUNDS = 3
#: A pseudo-label needs this probability.
CONFIDENT = 0.97
#: Intervals that a number is cut into.  With this few, all documents fall into a bounded number
#: of combinations, whose counts are all that the fitting needs.
INTERVALS = 5

CONTENT = {
    "log_words": "ln(1 + n_words)",
    "repeated": "n_repeat_words / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "exclamations": "n_exclamations / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "words_a_line": "n_words / greatest(n_lines, 1)",
}
#: Names in the metadata, and the places that each kind is hashed to.
METADATA = {"lang": 64, "source": 1024}


def quality_features(docs: DataFrame) -> DataFrame:
    """Measures of each text (``content``, an array of numbers) and its metadata (``names``, ``n_chars``).

    Columns that ``docs`` lacks count as null.
    """
    known = lambda name, kind: F.col(name).cast(kind) if name in docs.columns else F.lit(None).cast(kind)
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    measured = docs.select("doc_id", measure(F.col("text")).alias("m"), capitals.alias("n_capitals"),
                           F.array(*(F.coalesce(known(n, "string"), F.lit("")) for n in METADATA)).alias("names"),
                           F.coalesce(known("n_chars", "double"), F.lit(-1.0)).alias("n_chars"))
    return measured.select("doc_id", "names", "n_chars", "n_capitals", "m.w.*", "m.l.*", "m.*").select(
        "doc_id", F.array(*(F.expr(x).cast("double") for x in CONTENT.values())).alias("content"), "names", "n_chars")


@dataclass
class View:
    """Logistic regression on the intervals that numbers fall in, and on names."""

    edges: list[np.ndarray]
    weights: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)

    def log_odds(self, places: np.ndarray) -> np.ndarray:
        slope, shift = self.scale
        return slope * (self.weights[places].sum(axis=1) + self.weights[-1]) + shift


def quantiles(numbers: np.ndarray) -> list[np.ndarray]:
    """Bounds of each column's intervals, so that odd values have intervals of their own."""
    return [np.unique(np.quantile(c, np.linspace(0, 1, INTERVALS + 1)[1:-1])) for c in numbers.T]


def find_places(edges: list[np.ndarray], numbers: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For each row, the places of its features in a view's weights."""
    within = [i * INTERVALS + np.searchsorted(e, column, side="left") for i, (e, column) in enumerate(zip(edges, numbers.T))]
    return np.stack([*within, *(len(edges) * INTERVALS + column for column in names.T)], axis=1).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_view(edges: list[np.ndarray], size: int, places: np.ndarray, good: np.ndarray, n: np.ndarray, steps: int = 400) -> View:
    """Fit ``size`` weights and a constant by gradient steps, on rows that each stand for ``n`` documents."""
    view = View(edges, np.zeros(size + 1))
    columns = np.concatenate([places, np.full((len(places), 1), size, places.dtype)], axis=1)
    share = n / n.sum()
    speed, scale = np.zeros_like(view.weights), np.full_like(view.weights, 1e-8)
    for _ in range(steps):
        error = (good - _sigmoid(view.weights[columns].sum(axis=1))) * share
        gradient = np.bincount(columns.ravel(), np.repeat(error, columns.shape[1]), size + 1) - 1e-4 * view.weights
        speed, scale = 0.9 * speed + 0.1 * gradient, 0.99 * scale + 0.01 * gradient ** 2
        view.weights += 0.05 * speed / (np.sqrt(scale) + 1e-6)
    return view


def _calibrate(view: View, places: np.ndarray, good: np.ndarray) -> None:
    """Scale a view's log odds to the labels of rows that it was not fitted on."""
    if not len(good):
        return
    raw, (slope, shift) = view.log_odds(places), view.scale
    for _ in range(500):
        error = good - _sigmoid(slope * raw + shift)
        slope += 0.05 * (error * raw).mean()
        shift += 0.2 * error.mean()
    view.scale = (max(slope, 0.0), shift)


@dataclass
class QualityModel:
    """Both views; ``prior`` is the log odds of a good text, which each view already holds."""

    content: View
    metadata: View
    prior: float

    def probability(self) -> Column:
        """The probability that a text is good, from the columns of ``quality_features``."""
        def run(content: pa.Array, names: pa.Array, n_chars: pa.Array) -> pa.Array:
            own, about = _both_places((self.content.edges, self.metadata.edges), content, names, n_chars)
            return pa.array(_sigmoid(self.content.log_odds(own) + self.metadata.log_odds(about) - self.prior))

        run.__annotations__ = {"content": pa.Array, "names": pa.Array, "n_chars": pa.Array, "return": pa.Array}
        # Marked so that Spark neither moves nor repeats the call.
        return F.arrow_udf(run, "double").asNondeterministic()("content", "names", "n_chars")


def _numbers(content: pa.Array, n_chars: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (content.flatten().to_numpy(zero_copy_only=False).reshape(len(n_chars), len(CONTENT)),
            n_chars.to_numpy(zero_copy_only=False).reshape(-1, 1))


def _both_places(edges, content: pa.Array, names: pa.Array, n_chars: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places of each row's features in the content view and in the metadata view."""
    texts = np.array(names.flatten().to_pylist(), object).reshape(len(n_chars), len(METADATA))
    named, first = np.zeros(texts.shape, np.int64), 0
    for i, size in enumerate(METADATA.values()):
        places = {name: first + zlib.crc32(name.encode()) % size for name in set(texts[:, i])}
        named[:, i] = [places[name] for name in texts[:, i]]
        first += size
    own, about = _numbers(content, n_chars)
    return find_places(edges[0], own, named[:, :0]), find_places(edges[1], about, named)


def _told(views: list[View]):
    """Count, for each view, the combinations of features in documents that the other view is sure of."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            places = _both_places([view.edges for view in views], *(batch.column(c) for c in ("content", "names", "n_chars")))
            for learner, teacher in ((0, 1), (1, 0)):
                likely = _sigmoid(views[teacher].log_odds(places[teacher]))
                sure = (likely >= CONFIDENT) | (likely <= 1 - CONFIDENT)
                rows = np.concatenate([places[learner][sure], (likely[sure, None] >= 0.5)], axis=1).astype(np.int32)
                distinct, n = np.unique(rows, axis=0, return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(n), learner, np.int32)), pa.array(list(distinct), pa.list_(pa.int32())),
                                       pa.array(n)], ["learner", "combination", "n"])
    return run


def fit_quality(features: DataFrame, labels: DataFrame, *, sample: int = SAMPLE) -> QualityModel:
    """Co-train the two views on labelled documents (``doc_id``, ``quality`` 0 or 1) and all others.

    ``features`` comes from :func:`quality_features`.  In each round, every view labels the
    unlabelled documents that it is sure of, and the other view learns from them too; together
    they weigh no more than the labelled ones.  A fifth of the labels is kept for calibration.
    At most ``sample`` labelled documents are used, and every other document.  Of rows that repeat
    a labelled ``doc_id`` one counts.  Without labels of both kinds every text is as good as the
    next, with a probability of 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.min(F.col("quality").cast("double")).alias("good")).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample)
    same = F.col("doc_id") == F.col("labelled_id")
    table = features.join(F.broadcast(known), same).groupBy("doc_id").agg(
        F.min(F.struct("good", "content", "names", "n_chars")).alias("row")).select("doc_id", "row.*").orderBy("doc_id").toArrow()
    sizes = [len(CONTENT) * INTERVALS, INTERVALS + sum(METADATA.values())]
    good = table.column("good").to_numpy()
    held = mix(table.column("doc_id").to_numpy().astype(np.uint64)) % np.uint64(5) == 0
    if len(np.unique(good[~held])) < 2:
        return QualityModel(View([np.zeros(0)] * len(CONTENT), np.zeros(sizes[0] + 1)), View([np.zeros(0)], np.zeros(sizes[1] + 1)), 0.0)
    columns = [table.column(c).combine_chunks() for c in ("content", "names", "n_chars")]
    edges = [quantiles(numbers[~held]) for numbers in _numbers(columns[0], columns[2])]
    places, once = _both_places(edges, *columns), np.ones((~held).sum())
    views = [fit_view(e, size, p[~held], good[~held], once) for e, size, p in zip(edges, sizes, places)]
    others = features.join(F.broadcast(known), same, "left_anti")
    for _ in range(ROUNDS):
        for view, p in zip(views, places):
            _calibrate(view, p[held], good[held])
        told = others.mapInArrow(_told(views), "learner int, combination array<int>, n long").groupBy(
            "learner", "combination").agg(F.sum("n").alias("n")).orderBy("learner", "combination").toPandas()
        for i, (e, size, p) in enumerate(zip(edges, sizes, places)):
            own = told[told["learner"] == i]
            rows = np.array(own["combination"].tolist(), np.int32).reshape(len(own), p.shape[1] + 1)
            n = own["n"].to_numpy(np.float64)
            n *= min(1.0, len(once) / max(n.sum(), 1.0))
            views[i] = fit_view(e, size, np.concatenate([p[~held], rows[:, :-1]]),
                                np.concatenate([good[~held], rows[:, -1]]), np.concatenate([once, n]))
    for view, p in zip(views, places):
        _calibrate(view, p[held], good[held])
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    return QualityModel(*views, float(np.log(share / (1 - share))))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The probability that each document is of good quality: ``doc_id``, ``quality`` and ``kept``
    (from 0.5 on).  A null text counts as empty.  Repeated rows get equal results."""
    features = saved(quality_features(docs), "quality-features")
    return features.select("doc_id", fit_quality(features, labels).probability().alias("quality")).withColumn(
        "kept", F.col("quality") >= 0.5)
