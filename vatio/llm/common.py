"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.sources.storage import new_folder


def text_bytes(column: str) -> Column:
    """The UTF-8 bytes of a text column; null counts as the empty text."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and continue from the copy.

    Later steps read the stored rows, so values that depend on how rows were spread (row
    ids) stay fixed, and a lost executor costs only the tasks that read its files."""
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fold(id_column: str, folds: int) -> Column:
    """crc32 of the id written as text, modulo ``folds``; a null id counts as ''."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds


_held: dict[Hashable, Any] = {}


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """A value that the tasks of one worker process share. A process holds one at a time: the
    value of an earlier step is let go, so that its memory is free for the next."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


MIX = np.uint64(0x9E3779B97F4A7C15)


def _character_classes(pattern: bytes) -> np.ndarray:
    """For each byte: 0 white space, 1 part of a word, 2 a character listed in ``pattern``."""
    classes = np.ones(256, np.uint8)
    classes[list(pattern)] = 2
    classes[list(b" \t\n\x0b\x0c\r")] = 0
    return classes


class TokenHashes:
    """64-bit hashes of the words of a text, all words at once.

    A word is a run of anything but ASCII white space; characters in ``apart`` form words of
    their own. The hash is a polynomial in the word's bytes modulo 2**64, mixed at the end:
    every byte plus one is multiplied by a power that depends on its place in the text, words are
    summed, and each sum is divided by the power of the word's start."""

    base = 0xD6E8FEB86659FD93
    inverse = pow(base, -1, 1 << 64)

    def __init__(self, apart: bytes = b""):
        self.classes = _character_classes(apart)
        self._grow(1 << 14)

    def _grow(self, size: int) -> None:
        steps = np.full((2, size), 1, np.uint64)
        steps[0, 1:], steps[1, 1:] = self.base, self.inverse
        self.up, self.down = np.multiply.accumulate(steps, axis=1)

    def __call__(self, text: bytes) -> np.ndarray:
        if len(text) > len(self.up):
            self._grow(2 * len(text))
        data = np.frombuffer(text, np.uint8)
        classes = self.classes[data]
        begins = classes != 0
        begins[1:] &= classes[1:] != classes[:-1]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.empty(0, np.uint64)
        terms = self.up[: len(data)] * np.where(classes != 0, data + np.uint8(1), 0)
        hashes = np.add.reduceat(terms, starts) * self.down[starts]
        hashes ^= hashes >> np.uint64(32)
        return hashes * MIX


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash per run of ``size`` neighbouring words (none if fewer words)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, size):
        out ^= out >> np.uint64(29)
        out *= MIX
        out += hashes[k : k + count]
    return out


def by_row(
    make: Callable[[], Callable[..., tuple]], schema: pa.Schema, rows_per_batch: int = 2000
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that turns each input row into one output row.

    ``make`` runs once per task and returns the row function, which takes the input
    columns in order. Batches are cut small so that long texts do not pile up."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_batch):
                part = batch.slice(start, rows_per_batch)
                out = [row(*values) for values in zip(*(c.to_pylist() for c in part.columns))]
                columns = zip(*out) if out else [[] for _ in schema]
                yield pa.record_batch(
                    [pa.array(list(values), field.type) for values, field in zip(columns, schema)], schema=schema
                )

    return run
