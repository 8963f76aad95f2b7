"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's own measures and those of the lines
next to it speak for either label, and neighbouring labels prefer to agree.
Forward-backward gives the probability of each label for every line; their
mean, weighted by line length, is what a document is scored by.

The model is trained on a bounded sample of labelled documents, whose lines
take their document's label.  Scoring reads every line of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.text_blocks import EXACT_CODES, Words, blocks

#: Labelled documents that the model is trained on, at most.
SAMPLE_DOCUMENTS = 4000

#: Kinds of bytes whose share of a line is a measure.
KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "#*$%&<>^~=_\\{}[]@", "|", "!?", "0123456789", ".,;:"]
MEASURES = len(KINDS) + 5


def _measures(block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of each line of a block, its weight, and the first line of each text."""
    words = Words(block, EXACT_CODES)
    data = words.data.copy()
    ends = words.text_starts[1:-1] - 1
    data[ends] = 10
    starts = np.concatenate([[0], np.flatnonzero(data == 10) + 1])
    firsts = np.searchsorted(starts, words.text_starts[:-1])
    firsts = np.concatenate([firsts, [len(starts)]])
    length = np.diff(np.concatenate([starts, [len(data) + 1]])) - 1
    size = np.maximum(length, 1)

    def per_line(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[np.minimum(starts + length, len(flags))] - total[np.minimum(starts, len(flags))]

    line_of = np.searchsorted(starts, words.starts, "right") - 1
    n_words = np.bincount(line_of, minlength=len(starts))
    n = len(words.hashes)
    repeats = np.zeros(n, bool)
    repeats[1:] = (words.hashes[1:] == words.hashes[:-1]) & (line_of[1:] == line_of[:-1])
    columns = []
    for kind in KINDS:
        table = np.zeros(256, np.uint8)
        table[list(kind.encode())] = 1
        columns.append(np.sqrt(per_line(table[data]) / size))
    some = np.maximum(n_words, 1)
    columns += [
        np.bincount(line_of, repeats, len(starts)) / some,
        np.minimum(size / some, 30) / 10,
        np.log1p(n_words) / 5,
        (n_words == 0).astype(float),
        np.ones(len(starts)),
    ]
    return np.stack(columns, 1), length.astype(float) + 1, firsts


def line_features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text: the features of its lines (their own measures, then the
    means of the lines before and after), and the lines' weights."""
    for block in blocks(texts):
        own, weight, firsts = _measures(block)
        for first, end in zip(firsts[:-1], firsts[1:]):
            x = own[first:end]
            near = np.zeros_like(x)
            near[1:] += x[:-1] / 2
            near[:-1] += x[1:] / 2
            yield np.concatenate([x, near], 1), weight[first:end]


@dataclass
class LineModel:
    """``weights`` of the features for label good, ``step`` the gain of two
    neighbours that agree, ``slope`` and ``shift`` from the weighted mean to a score."""

    weights: np.ndarray
    step: float
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, features: list[np.ndarray]) -> list[np.ndarray]:
        """The probability that a line is good, for the lines of each text."""
        return _forward_backward(self.weights, self.step, features)[0]

    def scores(self, features: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
        means = _weighted_means(self.marginals(features), weights)
        return 1 / (1 + np.exp(-(self.slope * means + self.shift)))


def _weighted_means(good: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    return np.array([np.average(g, weights=w) for g, w in zip(good, weights)])


def _forward_backward(
    weights: np.ndarray, step: float, features: list[np.ndarray]
) -> tuple[list[np.ndarray], np.ndarray]:
    """P(good) of every line, and the expected number of agreeing neighbours of each text.

    A two-label chain needs only the log-odds that reach a line from either
    side.  All texts advance together, the longest first, so that those still
    going are a prefix."""
    order = np.argsort([-len(x) for x in features], kind="stable")
    lengths = np.array([len(features[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    odds = np.clip(np.concatenate([features[i] for i in order]) @ weights, -30, 30)
    ahead, back = np.zeros(len(odds)), np.zeros(len(odds))

    def passed(x: np.ndarray) -> np.ndarray:
        return np.logaddexp(x + step, 0) - np.logaddexp(x, step)

    going = [np.count_nonzero(lengths > t) for t in range(lengths[0])]
    for t in range(1, len(going)):
        at = starts[: going[t]] + t
        ahead[at] = passed(ahead[at - 1] + odds[at - 1])
        end = starts[1 : going[t] + 1] - 1 - t
        back[end] = passed(back[end + 1] + odds[end + 1])
    good = 1 / (1 + np.exp(-np.clip(ahead + odds + back, -500, 500)))
    agree = np.zeros(len(order))
    if len(odds) > 1:
        left, right = ahead + odds, odds + back
        a, b = left[:-1], right[1:]
        same = np.logaddexp(a + b, 0) + step
        share = 1 / (1 + np.exp(np.clip(np.logaddexp(a, b) - same, -500, 500)))
        inside = np.ones(len(odds) - 1, bool)
        inside[starts[1:-1] - 1] = False
        text = np.repeat(np.arange(len(order)), lengths)[:-1]
        agree = np.bincount(text[inside], share[inside], len(order))
    result: list[np.ndarray] = [None] * len(order)
    agreed = np.zeros(len(order))
    for k, i in enumerate(order):
        result[i], agreed[i] = good[starts[k] : starts[k + 1]], agree[k]
    return result, agreed


def fit(features: list[np.ndarray], weights: list[np.ndarray], labels: np.ndarray, rounds: int = 150) -> LineModel:
    """Maximises the likelihood of the labels, each text counting the same,
    then fits the score to the texts' weighted means."""
    if not features or len(set(labels.tolist())) < 2:
        return LineModel(np.zeros(2 * MEASURES), 0.0, 0.0, 4.0 * (float(np.mean(labels)) if len(labels) else 0.5) - 2.0)
    x = np.concatenate(features)
    lines = np.array([len(f) for f in features])
    share = np.repeat(1 / lines, lines)
    target = np.repeat(labels.astype(float), lines)
    pairs = lines - 1
    theta = np.zeros(x.shape[1] + 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, rounds + 1):
        good, agreed = _forward_backward(theta[:-1], theta[-1], features)
        error = (target - np.concatenate(good)) * share
        slope = np.append(x.T @ error, np.sum((pairs - agreed) / lines)) / len(labels) - 1e-4 * theta
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta += 0.3 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
        theta[-1] = np.clip(theta[-1], 0, 3)
    model = LineModel(theta[:-1], float(theta[-1]))
    means = _weighted_means(model.marginals(features), weights)
    a, b = 4.0, -2.0
    for _ in range(50):  # Newton steps of a logistic regression on one number
        p = 1 / (1 + np.exp(-(a * means + b)))
        w = p * (1 - p) + 1e-6
        g = np.array([np.sum((labels - p) * means) - 1e-2 * a, np.sum(labels - p)])
        h = np.array([[np.sum(w * means**2) + 1e-2, np.sum(w * means)], [np.sum(w * means), np.sum(w)]])
        da, db = np.linalg.solve(h, g)
        a, b = a + np.clip(da, -2, 2), b + np.clip(db, -2, 2)
    model.slope, model.shift = float(a), float(b)
    return model


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineModel:
    """A model from ``labels`` (doc_id, label 0 or 1) of ``documents``.

    At most ``sample`` labelled documents are used, chosen by a hash of their
    id.  Rows with a null id or label are left out; without both labels the
    model scores every text alike."""
    chosen = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(line_features(batch.column(0).to_pylist()))
            yield pa.record_batch(
                {
                    "x": pa.array([f.astype(np.float32).tobytes() for f, _ in found], pa.binary()),
                    "weight": pa.array([w.tobytes() for _, w in found], pa.binary()),
                    "label": batch.column(1),
                }
            )

    joined = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = joined.select("text", "label").mapInArrow(measured, "x binary, weight binary, label int").toPandas()
    features = [np.frombuffer(x, np.float32).reshape(-1, 2 * MEASURES).astype(float) for x in rows["x"]]
    return fit(features, [np.frombuffer(w) for w in rows["weight"]], rows["label"].to_numpy(float))


def scored(documents: DataFrame, model: LineModel) -> DataFrame:
    """``documents`` with ``quality_score``, from 0 to 1: higher is better.

    A null or empty text counts as one empty line.  Existing columns stay; one
    already called ``quality_score`` is replaced."""
    kept = documents.drop("quality_score")
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = list(line_features(texts))
        return pd.Series(sent.value.scores([f for f, _ in found], [w for _, w in found])) if found else pd.Series([], dtype=float)

    return kept.withColumn("quality_score", score("text"))


def fold(doc_id: str, folds: int) -> F.Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from four of five folds of
    the labelled ones; documents of the fifth fold are marked ``held_out``."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = train(documents, labels.where(fold("doc_id", 5) != 0))
    return scored(documents, model).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )
