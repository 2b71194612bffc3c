"""Encoding texts into SentencePiece ids and back.

An Aho-Corasick automaton over the vocabulary reads a word once. At every position it
reports all pieces that end there, longest first, by following its output links, and each
of them may extend the best segmentation up to its start:

* in a unigram vocabulary the segmentation with the highest sum of scores wins;
* in a vocabulary of ranked merges (BPE) a piece may follow another only if merging their
  joint text would leave the two apart. Exactly one segmentation passes, and it is the one
  that merging the whole word gives.

No piece crosses from a word into the next space, so words are encoded on their own and
remembered, up to a bounded number per worker. Rows are encoded in Arrow batches without a
shuffle; the vocabulary is broadcast.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.common import text_bytes

SPACE = "▁"
UNIT = re.compile(" *[^ ]+| +")
REMEMBERED = 700_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with scores by id; ``bytes_from`` is the id of the piece for byte 0."""

    pieces: list[str]
    scores: list[float]
    usable: list[bool]  # False for control and byte pieces
    bytes_from: int
    ranked: bool  # scores are merge ranks, not log-probabilities

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in ids]
        scores = [model.get_score(i) for i in ids]
        ranked = all(score == int(score) for score, other in zip(scores, special) if not other)
        first_byte = next((i for i in ids if model.is_byte(i)), -1)
        return cls([model.id_to_piece(i) for i in ids], scores, [not s for s in special], first_byte, ranked)


class PieceEncoder:
    """Encodes words with one pass of the automaton each."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.vocabulary = vocabulary
        self.ids = {p: i for i, (p, use) in enumerate(zip(vocabulary.pieces, vocabulary.usable)) if use}
        self.inside = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), piece, vocabulary.scores[i]))
        self.automaton.make_automaton()
        self.ranks = {piece: -vocabulary.scores[i] for piece, i in self.ids.items()}
        self.apart: dict[tuple[str, str], bool] = {}
        self.made_of: dict[str, list[str]] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, text: str, until: int = 1) -> list[str]:
        """Merge neighbours in the order of their ranks, down to ``until`` pieces."""
        parts: list[str | None] = list(text)
        left, size = len(parts), len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        waiting = [(self.ranks[a + b], k, a + b) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
        heapify(waiting)
        while waiting and left > until:
            _, k, joint = heappop(waiting)
            follower = after[k]
            if parts[k] is None or follower == size or parts[k] + parts[follower] != joint:
                continue  # one of the two has been merged since
            parts[k], parts[follower], after[k] = joint, None, after[follower]
            left -= 1
            if after[k] < size:
                before[after[k]] = k
            for first in (before[k], k):
                if first >= 0 and after[first] < size and (pair := parts[first] + parts[after[first]]) in self.ranks:
                    heappush(waiting, (self.ranks[pair], first, pair))
        return [part for part in parts if part is not None]

    def halves(self, piece: str) -> list[str]:
        """The two pieces whose merge makes this one."""
        if piece not in self.made_of:
            self.made_of[piece] = self.merged(piece, until=2)
        return self.made_of[piece]

    def fits(self, left: str, right: str) -> bool:
        """True if merging leaves a boundary between two neighbouring pieces.

        Undoes the merges that made the two, latest first. At each step the pieces that
        touch at the boundary must not have a merge of their own that comes before the one
        just undone; among equals the leftmost comes first."""
        limit = float("inf")
        while True:
            if self.ranks.get(left + right, limit) < limit:
                return False
            made_left, made_right = (self.ranks[p] if len(p) > 1 else -1.0 for p in (left, right))
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                limit, left = made_left, self.halves(left)[1]
            else:
                limit, right = made_right + 0.5, self.halves(right)[0]

    def merge_path(self, word: str) -> list[str]:
        """The last piece of the one segmentation that merging allows, for each prefix."""
        last: list[str | None] = ["", *[None] * len(word)]
        for end, (size, piece, _) in self.automaton.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - size]
                if before is not None:
                    pair = before, piece
                    if pair not in self.apart:
                        if len(self.apart) >= REMEMBERED:
                            self.apart.clear()
                        self.apart[pair] = not before or self.fits(before, piece)
                    if self.apart[pair]:
                        last[end + 1] = piece
        return last

    def best_path(self, word: str) -> list[str]:
        """The last piece of the segmentation with the highest score, for each prefix."""
        last, best = [""] * (len(word) + 1), [0.0, *[float("-inf")] * len(word)]
        for end, (size, piece, score) in self.automaton.iter(word):
            total = best[end + 1 - size] + score
            if total > best[end + 1]:
                best[end + 1], last[end + 1] = total, piece
        return last

    def segment(self, word: str) -> list[str]:
        """The pieces of a word; characters outside the vocabulary stand alone."""
        found: list[str] = []
        for known, run in groupby(word, self.ids.__contains__):
            text = "".join(run)
            found += self._known(text) if known else text
        return found

    def _known(self, word: str) -> list[str]:
        if self.vocabulary.ranked and word.startswith(SPACE * 2):  # runs of spaces share one rank
            return self.merged(word)
        last = self.merge_path(word) if self.vocabulary.ranked else self.best_path(word)
        pieces, end = [], len(word)
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def __call__(self, text: str) -> bytes:
        """The ids of a text as native 32-bit integers."""
        units = UNIT.findall(" " + text.replace(SPACE, " ")) if text else []
        if len(self.words) > REMEMBERED:
            self.words.clear()
        for unit in units:
            if unit not in self.words:
                self.words[unit] = self._encoded(unit)
        return b"".join(map(self.words.__getitem__, units))

    def _encoded(self, unit: str) -> bytes:
        """Ids of a word, from those of the parts between which no piece reaches."""
        text = unit.replace(" ", SPACE)
        cuts = [k for k, pair in enumerate(zip(text, text[1:]), 1) if pair not in self.inside]
        found = []
        for start, end in zip([0, *cuts], [*cuts, len(text)]):
            part = text[start:end]
            if part not in self.words:
                self.words[part] = self._part(part)
            found.append(self.words[part])
        return b"".join(found)

    def _part(self, part: str) -> bytes:
        ids: list[int] = []
        for piece in self.segment(part):
            known = self.ids.get(piece)
            if known is not None:
                ids.append(known)
            elif self.vocabulary.bytes_from >= 0:
                ids += [self.vocabulary.bytes_from + byte for byte in piece.encode()]
            else:
                ids.append(0)
        return array("i", ids).tobytes()


class PieceDecoder:
    """Joins the texts of ids; the space put before a text is taken off again."""

    def __init__(self, vocabulary: Vocabulary):
        first = vocabulary.bytes_from
        self.texts = [piece.replace(SPACE, " ").encode() if use else b"" for piece, use in zip(vocabulary.pieces, vocabulary.usable)]
        if first >= 0:
            self.texts[first : first + 256] = [bytes([byte]) for byte in range(256)]

    def __call__(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


_encoders: dict[str, PieceEncoder] = {}


def _map_rows(rows: DataFrame, convert, kind: pa.DataType, name: str, spark_type: str) -> DataFrame:
    """Replace the second column of (id, value) by ``convert(batch values)``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.record_batch([part.column(0), convert(part.column(1)).cast(kind)], names=["id", name])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {name} {spark_type}")


def _vocabulary(path: str | None) -> Vocabulary:
    return Vocabulary.read(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode(docs: DataFrame, model_file: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids) for every document: the ids of its text in a SentencePiece vocabulary.

    ``model_file`` is a model without text normalisation (default: piece_bpe_32k.model in
    ``TOKENIZER_DIR``). A null or empty text has no ids. Rows that repeat an id are encoded
    one by one; an empty table gives no rows.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(_vocabulary(model_file)), uuid4().hex

    def convert(texts: pa.Array) -> pa.Array:
        if name not in _encoders:  # kept between the tasks of a worker
            _encoders.clear()
            _encoders[name] = PieceEncoder(shared.value)
        encoder = _encoders[name]
        found = [encoder(text.decode("utf-8", "replace")) for text in texts.to_pylist()]
        offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    rows = docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"))
    return _map_rows(rows, convert, pa.list_(pa.int32()), "ids", "array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, model_file: str | None = None, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """(id, text) for every row of ids; null or no ids give the empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(_vocabulary(model_file))

    def convert(ids: pa.Array) -> pa.Array:
        decoder = PieceDecoder(shared.value)
        return pa.array([decoder(row or ()) for row in ids.to_pylist()], pa.string())

    rows = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return _map_rows(rows, convert, pa.string(), "text", "string").withColumnRenamed("id", id_column)
