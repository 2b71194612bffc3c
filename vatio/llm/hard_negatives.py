"""Hard negatives for contrastive training: for an anchor and one of its positives, the rows
of other labels that score just below the positive.

Every vector is rotated by one fixed random rotation and reduced to the signs of its
components, one bit each. Stored beside this code are the vector's alignment with it (the
inner product with the code vector) and the length of what the code leaves out. From a few
popcounts these give an estimate of any inner product, and by the Cauchy-Schwarz inequality
an interval that surely holds it. Rows whose interval lies outside the wanted scores, or
below the best rows found so far, are passed over; the others are scored with integers.
So the result is exact, whatever the codes look like.

Anchors are searched in blocks of bounded size against all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatio.llm.common import staged

SCALE = 256
ANCHORS_PER_BLOCK = 8192
PAIRS_AT_ONCE = 1 << 21
PLANES = 8  # bits of a rotated anchor component
ENCODED = "vec_id bigint, label int, vector array<bigint>, code array<bigint>, alignment double, rest double"

Batches = Iterable[pa.RecordBatch]


def rotation(size: int) -> np.ndarray:
    """The random rotation of all vectors with ``size`` components."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _matrix(column: pa.Array, rows: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(rows, -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    rows, size = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * size, pa.int32()), pa.array(matrix.ravel()))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(np.uint64)


def _encode(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = _matrix(batch.column("vector"), batch.num_rows, np.int64)
        size = vectors.shape[1]
        turned = vectors @ rotation(size)
        alignment = np.abs(turned).sum(axis=1) / np.sqrt(size)
        rest = np.sqrt(np.maximum((turned**2).sum(axis=1) - alignment**2, 0))
        code = _packed(turned > 0).view(np.int64)
        columns = [batch.column("vec_id"), batch.column("label"), _lists(vectors), _lists(code), pa.array(alignment), pa.array(rest)]
        yield pa.record_batch(columns, names=["vec_id", "label", "vector", "code", "alignment", "rest"])


class Anchors:
    """A block of anchors, prepared for estimates against codes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(np.float64)
        turned = self.vectors @ rotation(vectors.shape[1])
        self.lowest = turned.min(axis=1)
        self.step = np.maximum(turned.max(axis=1) - self.lowest, 1e-9) / (2**PLANES - 1)
        levels = np.rint((turned - self.lowest[:, None]) / self.step[:, None]).astype(np.int64)
        rounded = self.lowest[:, None] + self.step[:, None] * levels
        self.planes = [_packed((levels >> plane) & 1 == 1) for plane in range(PLANES)]
        self.sums = rounded.sum(axis=1)
        self.lost = np.sqrt(((turned - rounded) ** 2).sum(axis=1))
        self.squares = (turned**2).sum(axis=1)

    def intervals(self, code: np.ndarray, alignment: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds on the inner product of every anchor (rows) with every coded vector."""
        weighted = np.zeros((len(self.ids), len(code)))
        for plane, bits in enumerate(self.planes):
            for word in range(code.shape[1]):
                weighted += np.bitwise_count(bits[:, word, None] & code[None, :, word]) * float(1 << plane)
        ones = np.bitwise_count(code).sum(axis=1)
        positive = self.lowest[:, None] * ones + self.step[:, None] * weighted
        along = (2 * positive - self.sums[:, None]) / np.sqrt(self.vectors.shape[1])
        # the anchor's part beside the code vector meets the row's part beside it
        surely = np.maximum(np.abs(along) - self.lost[:, None], 0)
        beside = np.sqrt(np.maximum(self.squares[:, None] - surely**2, 0))
        middle, width = along * alignment, self.lost[:, None] * alignment + beside * rest
        width += 1e-9 * (np.abs(middle) + width) + 1e-6
        return middle - width, middle + width


class Best:
    """The first ``count`` rows of each wanted list: higher scores first, then smaller ids."""

    def __init__(self, lists: int, count: int):
        self.count, self.worst = count, np.full(lists, -np.inf)
        self.rows = np.empty((0, 3), np.int64)  # list, score, row id

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([lists, scores, ids], axis=1)])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows = rows[place < self.count]
        full = rows[place == self.count - 1]
        self.worst[full[:, 0]] = full[:, 1]


FOUND = "list bigint, score bigint, vec_id bigint"


def _search(anchors: Anchors, low: np.ndarray, high: np.ndarray, same_label: bool, count: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """For each anchor and each of its columns in ``low`` and ``high``, the best ``count``
    rows of a task with a score between the two. List numbers run through the matrix."""
    per_anchor = low.shape[1]
    largest = np.sqrt(anchors.squares.max(initial=0))

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        best = Best(low.size, count)
        rows_at_once = max(1, PAIRS_AT_ONCE // len(anchors.ids))
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                alignment, rest = part.column("alignment").to_numpy(), part.column("rest").to_numpy()
                if largest * np.hypot(alignment, rest).max() > 2**52:
                    raise ValueError("scores do not fit: the vectors' components are too large")
                least, most = anchors.intervals(_matrix(part.column("code"), len(ids), np.int64).view(np.uint64), alignment, rest)
                fits = (anchors.labels[:, None] == labels) == same_label
                fits &= anchors.ids[:, None] != ids
                wanted = np.maximum(low, best.worst.reshape(low.shape))
                fits &= (most >= wanted.min(axis=1)[:, None]) & (least <= high.max(axis=1)[:, None])
                rows = np.flatnonzero(fits.any(axis=0))
                vectors = _matrix(part.column("vector"), len(ids), np.int64)[rows].astype(np.float64)
                scores = anchors.vectors @ vectors.T  # whole numbers below 2**53: exact
                for k in range(per_anchor):
                    a, r = np.nonzero(fits[:, rows] & (scores >= wanted[:, k, None]) & (scores <= high[:, k, None]))
                    if len(a):
                        best.add(a * per_anchor + k, scores[a, r].astype(np.int64), ids[rows[r]])
        yield pa.record_batch([pa.array(best.rows[:, k]) for k in (0, 1, 2)], names=["list", "score", "vec_id"])

    return run


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows of each list over all tasks, with their rank from 1."""
    order = Window.partitionBy("list").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _usable(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    parts = F.col(vector_column).cast("array<double>")
    finite = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(parts, lambda x: F.floor(x * SCALE))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite & (F.size(vector_column) > 0))
    kept = F.min(F.struct(F.col(label_column).cast("int").alias("label"), whole.alias("vector"))).alias("kept")
    return rows.groupBy(F.col(id_column).cast("long").alias("vec_id")).agg(kept).select("vec_id", "kept.*")


RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 5,
    lowest_percent: int = 80,
) -> DataFrame:
    """The best ``negatives`` rows of other labels for each anchor and each of its
    ``positives`` best rows of the same label.

    Scores are inner products of the vectors' components, each multiplied by 256 and rounded
    down. A negative scores at least ``lowest_percent`` of its positive and at most as much.
    Equal scores go by smaller id. ``anchors`` is a condition on the id, as column vec_id.

    Rows without an id or label, or with a null, NaN or infinite component, take no part.
    Only vectors of the same length are compared. Of rows that repeat an id, the one with
    the smallest label and components counts. Other columns are ignored; an empty table, or
    one without anchors, gives an empty result. Returns anchor_id, positive_id, rank (from
    1), negative_id, positive_score and negative_score."""
    spark = vectors.sparkSession
    usable = staged(_usable(vectors, id_column, vector_column, label_column), "whole-vectors")
    lengths = usable.where(anchors).groupBy(F.size("vector").alias("length")).count().collect()
    found = spark.createDataFrame([], RESULT)
    for length, count in lengths:
        rows = usable.where(F.size("vector") == length)
        encoded = staged(rows.mapInArrow(_encode, ENCODED), "sign-codes")
        blocks = -(-count // ANCHORS_PER_BLOCK)
        block_of = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
        for number in range(blocks):
            chosen = encoded.where(anchors & (block_of == number)).select("vec_id", "label", "vector").toArrow()
            if chosen.num_rows:
                mined = _mine_block(encoded, chosen, positives, negatives, lowest_percent)
                found = found.unionByName(staged(mined, "hard-negatives"))
    return found


def _mine_block(encoded: DataFrame, chosen: pa.Table, positives: int, negatives: int, lowest_percent: int) -> DataFrame:
    spark = encoded.sparkSession
    chosen = chosen.combine_chunks()
    ids = chosen.column("vec_id").to_numpy()
    vectors = _matrix(chosen.column("vector").combine_chunks(), len(ids), np.int64)
    block = Anchors(ids, chosen.column("label").to_numpy(), vectors)

    all_scores = np.full((len(ids), 1), np.inf)
    near = _ranked(encoded.mapInArrow(_search(block, -all_scores, all_scores, True, positives), FOUND), positives).toArrow()
    anchor, rank = near.column("list").to_numpy(), near.column("rank").to_numpy() - 1
    score, positive = near.column("score").to_numpy(), near.column("vec_id").to_numpy()

    # an anchor with fewer positives keeps lists that no score can enter
    low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
    low[anchor, rank], high[anchor, rank] = -(-lowest_percent * score // 100), score
    below = _ranked(encoded.mapInArrow(_search(block, low, high, False, negatives), FOUND), negatives)
    lists = pa.table({"list": anchor * positives + rank, "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score})
    return below.join(spark.createDataFrame(lists), "list").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
