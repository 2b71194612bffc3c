"""A quality classifier over hashed word n-grams.

Words, runs of punctuation and their neighbouring pairs are hashed into a fixed number of
slots; a document is the root of its n-gram count in each slot, scaled to unit length. A
logistic regression over the slots is trained with follow-the-regularised-leader updates
(FTRL-proximal), which keep a learning rate per slot and set rare slots to exactly zero.
Scoring a document is one sparse dot product.

Training reads a bounded sample of the labelled documents (``training_rows``, the lowest
hashes of their ids): labels are scarce next to the documents, and one model of fixed size
has to fit every task. Only the sampled rows' slots reach the trainer. Scoring reads every
document once, without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.llm.common import MIX, TokenHashes, by_row, held, text_bytes

SLOT_BITS = 18
TRAINING_ROWS = 20_000
REPEATED = np.uint64(1)  # the hash of any token that follows itself
SHORT = 6.0  # texts with a smaller norm are not scaled up, so that the bias decides more
PUNCTUATION = string.punctuation.encode()


class NgramSlots:
    """Turns a text into (slots, weights): its single tokens and pairs of tokens."""

    def __init__(self, bits: int = SLOT_BITS):
        self.shift = np.uint64(64 - bits)
        self.hashes = TokenHashes(PUNCTUATION)

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        single = self.hashes(text.lower())
        pairs = (single[:-1] ^ (single[1:] >> np.uint64(7))) * MIX
        pairs[single[:-1] == single[1:]] = REPEATED
        slots, counts = np.unique(np.concatenate([single, pairs]) >> self.shift, return_counts=True)
        weights = np.sqrt(counts.astype(np.float32))
        return slots.astype(np.int32), weights / max(float(np.linalg.norm(weights)), SHORT)


def _slots(bits: int) -> NgramSlots:
    return held(("slots", bits), lambda: NgramSlots(bits))


@dataclass
class Ftrl:
    """Follow-the-regularised-leader state of a logistic regression; slot -1 is the bias."""

    slots: int
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def __post_init__(self):
        self.z = np.zeros(self.slots + 1)
        self.n = np.zeros(self.slots + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0.0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = (_sigmoid(float(w @ x)) - label) * x
        grown = self.n[at] + gradient * gradient
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] = grown


def _sigmoid(x: float) -> float:
    return 1.0 / (1.0 + np.exp(-min(max(x, -35.0), 35.0)))


def _with_bias(slots: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.append(slots, -1), np.append(x, 1.0)


def fit(examples: Iterable[tuple[np.ndarray, np.ndarray, int]], slots: int, passes: int) -> np.ndarray:
    """Weights (the bias last) after ``passes`` rounds over the examples. These stay as they
    come; the bias, which widens their numbers, is added to one at a time."""
    rows = list(examples)
    model = Ftrl(slots)
    for _ in range(passes):
        for at, x, label in rows:
            model.learn(*_with_bias(at, x), label)
    return model.weights().astype(np.float32)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    training_rows: int = TRAINING_ROWS,
    passes: int = 5,
    bits: int = SLOT_BITS,
) -> np.ndarray:
    """Learn quality from labelled documents; returns the model's weights.

    ``labels`` holds ids with a label of 0 or 1; rows with a null id or label are passed
    over, and at most ``training_rows`` of them are used. Without usable labels every
    weight is zero and every score one half.
    """
    sample = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_label")
        .limit(training_rows)
    )
    texts = docs.select(F.col(id_column).alias("_id"), text_bytes(text_column).alias("_text"))
    labelled = texts.join(F.broadcast(sample), "_id").select("_id", "_text", "_label")

    def features():
        slots_of = _slots(bits)

        def row(key, text, label):
            slots, x = slots_of(text)
            return hash(key), slots.tobytes(), x.astype(np.float32).tobytes(), label

        return row

    rows = pa.schema([("key", pa.int64()), ("slots", pa.binary()), ("x", pa.binary()), ("label", pa.int32())])

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), key=lambda r: r[0] * 0x9E3779B1 % (1 << 32))
        examples = ((np.frombuffer(s, np.int32), np.frombuffer(x, np.float32), label) for _, s, x, label in found)
        weights = fit(examples, 1 << bits, passes)
        yield pa.record_batch([pa.array([weights.tobytes()])], names=["weights"])

    sampled = labelled.mapInArrow(by_row(features, rows), "key long, slots binary, x binary, label int")
    model = sampled.repartition(1).mapInArrow(learn, "weights binary").first()
    return np.frombuffer(model[0], np.float32) if model else np.zeros((1 << bits) + 1, np.float32)


def quality(docs: DataFrame, weights: np.ndarray, text_column: str = "text") -> Column:
    """The probability that a document's quality is 1, as a column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    bits = (len(weights) - 1).bit_length() - 1

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        slots_of, w = _slots(bits), shared.value
        return pd.Series([_probability(w, *slots_of(text)) for text in texts], dtype="float64")

    return probability(text_bytes(text_column))


def score(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score, predicted) per document: the probability that its quality is 1, and 1
    where that is at least one half. Null and empty texts are scored by the bias alone;
    rows that repeat an id are scored one by one; an empty table gives no rows."""
    scored = docs.select(F.col(id_column), quality(docs, weights, text_column).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, weights: np.ndarray, text_column: str = "text") -> DataFrame:
    """The documents whose score is at least one half, with all their columns."""
    return docs.where(quality(docs, weights, text_column) >= 0.5)


def _probability(weights: np.ndarray, slots: np.ndarray, x: np.ndarray) -> float:
    return float(_sigmoid(float(weights[slots] @ x) + float(weights[-1])))
