"""Quality classifier: logistic regression over hashed word n-grams.

A document's features are buckets of hashed n-grams: each word, each pair of
adjacent words, the look of each word's ending (case, digits, marks), pairs of
such looks, and whether a word repeats the one before it. A bucket counts by
its share of the document's features, so long and short texts compare.

The weights are learned with follow-the-regularised-leader updates, one
document at a time, from a bounded sample of labelled documents. A score is a
sparse dot product put through the logistic function.

Null and empty texts have no features and score by the bias alone. Without any
labelled rows every score is one half.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.labels import in_fold, labelled_sample
from fleetpulse.llm.rows import map_rows, words

BUCKETS = 1 << 18
# Labelled documents that the weights are learned from, at most: those with the smallest hashed ids.
SAMPLE_ROWS = 8_000
THRESHOLD = 0.3
FOLDS = 5

# How an ending looks: capital letters, digits, other letters; marks stay as they are.
LOOKS = bytes(
    65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 97 if 97 <= b <= 122 or b >= 128 else b for b in range(256)
)
PAIR, LOOK, LOOK_PAIR, REPEAT = (np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their values, whose squares add up to 1."""
    tokens = words(text)
    n = len(tokens)
    if not n:
        return np.empty(0, np.int64), np.empty(0)
    word = np.fromiter(map(crc32, tokens), np.uint32, n)
    endings = b" ".join([token[-3:] for token in tokens]).translate(LOOKS).split(b" ")
    look = np.fromiter(map(crc32, endings), np.uint32, n) * LOOK
    repeats = REPEAT + (word[1:] == word[:-1])
    hashed = np.concatenate([word, word[:-1] * PAIR + word[1:], look, look[:-1] * LOOK_PAIR + look[1:], repeats.astype(np.uint32)])
    hashed = (hashed ^ hashed >> np.uint32(15)) * PAIR >> np.uint32(14)
    buckets, counts = np.unique(hashed, return_counts=True)
    return buckets, np.sqrt(counts / len(hashed))


class FtrlRegression:
    """Logistic regression with per-coordinate follow-the-regularised-leader updates."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(BUCKETS + 1)
        self.n = np.zeros(BUCKETS + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0, -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def update(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        squares = gradient * gradient
        self.z[at] += gradient - (np.sqrt(self.n[at] + squares) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += squares


def fit(sample: DataFrame, passes: int = 3) -> np.ndarray:
    """Weights of the buckets, and last the bias, learned from ``text`` and ``label`` of a bounded sample.

    One task goes through the documents in hashed order, ``passes`` times; it
    holds the weights and one document at a time.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        model = FtrlRegression()
        for buckets, values, label in rows:
            model.update(np.frombuffer(buckets, np.int32), np.frombuffer(values, np.float32), int(label))
        yield (model.weights().astype(np.float32).tobytes(),)

    def featured(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, label in rows:
            buckets, values = features(text)
            yield doc_id, buckets.astype(np.int32).tobytes(), values.astype(np.float32).tobytes(), int(label)

    prepared = map_rows(sample, featured, "doc_id long, buckets binary, `values` binary, label int")
    ordered = (
        prepared.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(passes))))
        .repartition(1)
        .sortWithinPartitions("pass", F.xxhash64("pass", "doc_id"), "doc_id")
    )
    learned = map_rows(ordered.select("buckets", "values", "label"), run, "weights binary").collect()
    return np.frombuffer(bytes(learned[0][0]), np.float32) if learned else np.zeros(BUCKETS + 1, np.float32)


def text_scorer(weights: np.ndarray):
    """A function from a text to its score: 0 to 1, higher if it is likelier of good quality."""
    learned = weights.astype(np.float64)

    def score(text: str | None) -> float:
        buckets, values = features(text)
        return float(1 / (1 + np.exp(-np.clip(learned[buckets] @ values + learned[BUCKETS], -35, 35))))

    return score


def score_texts(docs: DataFrame, weights: np.ndarray, keep: Sequence[str] = ("doc_id",), least: float = 0.0) -> DataFrame:
    """The columns ``keep`` and ``score`` of every row that scores at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        score_of = text_scorer(shared.value)
        for text, *kept in rows:
            score = score_of(text)
            if score >= least:
                yield *kept, score

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return map_rows(docs.select(F.col("text").alias("_text"), *keep), run, f"{kinds}_score double").withColumnRenamed("_score", "score")


def well_scored(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that reach ``threshold``, with the columns of ``docs``."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    numbered = docs.toDF(*names).withColumn("text", F.col(names[docs.columns.index("text")]))
    return score_texts(numbered, weights, names, threshold).select(*names).toDF(*docs.columns)


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learned from the labelled documents that are not held out."""
    return fit(labelled_sample(docs, labels.where(~in_fold(FOLDS)), "quality", rows))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: ``held_out``, ``score`` and ``predicted`` (1 if the score reaches ``threshold``)."""
    scored = score_texts(docs, train(docs, labels))
    return scored.select(
        "doc_id", in_fold(FOLDS).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
