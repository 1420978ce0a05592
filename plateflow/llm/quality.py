"""Document quality learned from preferences between pairs of documents.

Bradley-Terry: the chance that one document is preferred to another is the logistic function of the
difference of their scores, and a score is linear in simple features of the whole text. The weights are
fitted on all pairs of a good and a bad document. How a document fares against all of the other label depends
only on how their scores are spread, so pairs are never listed: sums per bin of the score stand for them. The bar between good and bad is the quantile of the scores
that leaves as large a share below as there are bad documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.batches import slices, utf8
from plateflow.session import ensure_checkpoint_dir

# Scores are told apart by bins of this width while fitting, and the outer bins take the rest.
BINS, WIDTH = 256, 0.125

# Newton steps at most.
STEPS = 25

# Documents whose features one task adds up in a step: enough to outweigh starting it and handing on its sums.
SHARE = 50_000

# Kinds of bytes whose share of a text is a feature: capitals, digits, line ends, then signs.
KINDS = [range(65, 91), range(48, 58), [10], b".,;:", b"!?", b"|", b"#$%&*+<=>@\\^_`~{}[]/", b"-'\"()", [0, *range(1, 9), *range(14, 32), 127]]
MEMBER = np.array([[b in set(kind) for kind in KINDS] for b in range(256)], float)


def text_features(text: bytes) -> np.ndarray:
    """Features of one whole text; an empty text has zeros."""
    words = text.split()
    if not words:
        return np.zeros(len(KINDS) + 5)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ MEMBER / len(text)
    lines = text.split(b"\n")
    runs = len(words) - 2
    return np.array([*np.sqrt(shares), np.log1p(len(words)) / 10, min(len(text) / len(words), 40) / 10,
                     len(set(zip(words, words[1:], words[2:]))) / runs if runs > 0 else 1.0,
                     len(set(lines)) / len(lines), 1.0])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the score that separates good from bad."""

    weights: np.ndarray
    bar: float

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """Scores from 0 to 1; from 0.5 on a text counts as good."""
        raw = np.array([text_features(t) for t in texts]).reshape(len(texts), -1) @ self.weights - self.bar
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def pair_sums(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per label and bin of the score: the number of documents, and the sums of 1, x and their products."""
    sums = np.zeros((2, BINS, x.shape[1] + 1, x.shape[1] + 1))
    score = x @ weights
    place = np.clip((score / WIDTH + BINS / 2).astype(int), 0, BINS - 1) + BINS * good
    rows = np.column_stack([np.ones(len(x)), x])
    order = np.argsort(place, kind="stable")
    places, starts = np.unique(place[order], return_index=True)
    for at, some in zip(places, np.split(rows[order], starts[1:])):
        sums[at // BINS, at % BINS] = some.T @ some
    return sums


def newton_step(sums: np.ndarray, weights: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """The step that lowers the mean logistic loss over all pairs of a good and a bad document.

    Documents of one bin share its mean score; their features count one by one.
    """
    count, total, products = sums[:, :, 0, 0], sums[:, :, 0, 1:], sums[:, :, 1:, 1:]
    score = total @ weights / np.maximum(count, 1)
    p = 1 / (1 + np.exp(-np.clip(score[1][:, None] - score[0][None, :], -30, 30)))
    miss, bend, pairs = 1 - p, p * (1 - p), count[0].sum() * count[1].sum()
    slope = ((miss.T @ count[1]) @ total[0] - (miss @ count[0]) @ total[1]) / pairs + penalty * weights
    crossed = total[1].T @ bend @ total[0]
    curve = np.tensordot(bend @ count[0], products[1], 1) + np.tensordot(bend.T @ count[1], products[0], 1) - crossed - crossed.T
    return np.linalg.solve(curve / pairs + penalty * np.eye(len(weights)), slope)


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
                label: str = "quality") -> QualityModel:
    """Fit on all labelled documents for which ``learn`` (an expression on the key) holds.

    ``labels`` holds the key and a 0/1 column; null labels and keys are left out. The features are stored once,
    and every step of the fit adds them up where they are. Without both labels every text scores 0.5.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = labels.where(learn & F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.min(label).cast("int").alias("good"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            rows = [text_features(t).tolist() for t in utf8(batch.column(text))]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(rows, pa.list_(pa.float64()))], [key, "x"])

    # Features are taken before the join, so that no text is shuffled.
    kind = docs.schema[key].dataType.simpleString()
    found = (docs.where(learn & F.col(key).isNotNull()).select(key, text).mapInArrow(measure, f"`{key}` {kind}, x array<double>")
             .groupBy(key).agg(F.min("x").alias("x")).join(marked, key).select("good", "x").checkpoint())
    size = len(KINDS) + 5
    weights = np.zeros(size)
    counts = {row.good: row["count"] for row in found.groupBy("good").count().collect()}
    if len(counts) < 2:
        return QualityModel(weights, 0.0)
    found = found.coalesce(-(-sum(counts.values()) // SHARE)).persist()

    def add_up(weights: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, BINS, size + 1, size + 1))
            for batch in batches:
                x = batch.column("x").flatten().to_numpy().reshape(-1, size)
                sums += pair_sums(x, batch.column("good").to_numpy(), weights)
            yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], ["sums"])

        parts = found.mapInArrow(run, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums))
        return parts.treeReduce(np.add).reshape(2, BINS, size + 1, size + 1)

    for _ in range(STEPS):
        step = newton_step(add_up(weights), weights)
        weights = weights - step
        if np.abs(step).max() < 1e-3:
            break
    score = F.aggregate(F.zip_with("x", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    # The last score of the lower part and the first of the upper one, by their place among all scores.
    places = found.select(score.alias("score")).orderBy("score").rdd.zipWithIndex()
    around = places.filter(lambda row: counts[0] - 1 <= row[1] <= counts[0]).map(lambda row: row[0].score).collect()
    found.unpersist()
    return QualityModel(weights, float(np.mean(around)))


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key column and ``score`` (0 to 1) of every whole text.

    A null text scores as an empty one. Repeated rows and null keys are kept; an empty table gives no
    rows. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(model(utf8(batch.column(text))))], [key, "score"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least 0.5.

    A null text scores as an empty one. Repeated rows stay or go together; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(pa.array(model(utf8(batch.column(text))) >= 0.5))

    return docs.mapInArrow(run, docs.schema)
