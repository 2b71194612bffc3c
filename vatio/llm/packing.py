"""Packing documents into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as many pieces of
the full length as fit, then the binary digits of the rest, largest first. Each piece is a
sequence of its own, so no sequence crosses documents and none needs padding. Training
draws each batch from one bucket of equal lengths.

Tokenising runs in Arrow batches and needs no shuffle. White space always separates tokens
in the vocabularies used here, so each distinct word is tokenised once and its ids are
remembered (a bounded number of words per worker).
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vatio.llm.common import held, text_bytes

END_ID = 1
SEQUENCE_LENGTH = 2048


#: a word and the punctuation after it, between which tokens always part
ENDING = re.compile(rb"(.*[a-z])([!-@\[-`{-~]+)", re.DOTALL)


class WordTokens(dict):
    """The token ids of each word as little-endian unsigned 32-bit integers.

    The first ``limit`` words stay, which include all frequent ones. Later ones go to a table
    beside it that is emptied whenever it is full."""

    limit, later_limit = 600_000, 150_000
    joined = 200  # words tokenised in one text

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.later = tokenizer, {}
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def __missing__(self, word: bytes) -> bytes:
        return self.later[word]

    def _encode_plain(self, words: list[str]) -> Iterator[bytes]:
        """Words of letters alone have one last token each, by which their ids are told apart
        when many are tokenised at once."""
        groups = [words[k : k + self.joined] for k in range(0, len(words), self.joined)]
        encodings = self.tokenizer.encode_batch_fast([" ".join(group) for group in groups], add_special_tokens=False)
        for group, encoding in zip(groups, encodings):
            ids = np.array(encoding.ids, "<u4")
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) == len(group):
                packed, starts = ids.tobytes(), [0, *ends.tolist()]
                yield from (packed[a:b] for a, b in zip(starts, starts[1:]))
            else:
                yield from self._encode_each(group)

    def _encode_each(self, words: list[str]) -> Iterator[bytes]:
        for encoding in self.tokenizer.encode_batch_fast(words, add_special_tokens=False):
            yield array("I", encoding.ids).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]
        if len(self.later) >= self.later_limit:
            self.later.clear()

        def unknown(words: Iterable[bytes]) -> list[bytes]:
            return [word for word in words if word not in self and word not in self.later]

        new = unknown(set().union(*split))
        if new:
            table = self if len(self) < self.limit else self.later
            cut = {word: ENDING.fullmatch(word) for word in new if b"<|" not in word}
            parts = {part for found in cut.values() if found for part in found.groups()}
            plain, others = [], []
            for word in unknown(parts | {word for word in new if not cut.get(word)}):
                text = word.decode("utf-8", "replace")
                (plain if text.isalpha() else others).append((word, text))
            for words, encode in ((plain, self._encode_plain), (others, self._encode_each)):
                table.update(zip((word for word, _ in words), encode([text for _, text in words])))
            for word, found in cut.items():
                if found:
                    table[word] = self[found[1]] + self[found[2]]
        return [b"".join(map(self.__getitem__, words)) for words in split]


def _word_tokens(definition: str) -> WordTokens:
    """One table per worker process, shared by the tasks it runs."""

    def load() -> WordTokens:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        return WordTokens(Tokenizer.from_str(definition))

    return held(("word tokens", hash(definition)), load)


def piece_lengths(tokens: int, limit: int = SEQUENCE_LENGTH) -> list[int]:
    """Powers of two that add up to ``tokens``, none above ``limit``, largest first."""
    rest = tokens % limit
    binary = [1 << bit for bit in reversed(range(limit.bit_length())) if rest >> bit & 1]
    return [limit] * (tokens // limit) + binary


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise documents and cut them into sequences of power-of-two lengths.

    ``tokenizer_file`` is a definition for the tokenizers library whose vocabulary is
    lower case and never spans white space (default: word_bpe_49k.json in
    ``TOKENIZER_DIR``). Each document ends with ``end_id``. Returns one row per piece: the
    id, ``start`` (the document's tokens before it), ``length``, ``doc_tokens``,
    ``token_ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``
    in the sequence. A null or empty text gives one piece holding the end id; rows that
    repeat an id are packed one by one; an empty table gives no rows. The bucket of a
    sequence is its length.
    """
    if sequence_length < 1 or sequence_length & (sequence_length - 1):
        raise ValueError("sequence_length must be a power of two")
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    schema = pa.schema(
        [("row", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("token_ids", pa.binary())]
    )

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_tokens(definition.value).encode
        for batch in batches:
            for first in range(0, batch.num_rows, 250):
                part, out = batch.slice(first, 250), []
                for key, found in zip(part[0].to_pylist(), encode(part[1].to_pylist())):
                    ids = found + end
                    total, start = len(ids) // 4, 0
                    for length in piece_lengths(total, sequence_length):
                        out.append((key, start, length, total, ids[4 * start : 4 * (start + length)]))
                        start += length
                yield pa.record_batch([pa.array(list(c), f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("row"), text_bytes(text_column).alias("text"))
    schema = schema.set(0, pa.field("row", to_arrow_type(rows.schema["row"].dataType)))
    cut = rows.mapInArrow(pieces, f"row {kind}, start long, length long, doc_tokens long, token_ids binary")
    return cut.select(
        F.col("row").alias(id_column),
        "start",
        "length",
        "doc_tokens",
        "token_ids",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(packed: DataFrame, folder: str) -> None:
    """Store packed sequences as Parquet, one folder per sequence length."""
    packed.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(folder)
