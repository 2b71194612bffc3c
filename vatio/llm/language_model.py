"""Scoring texts with a language model held in a log-frequency Bloom filter.

The model counts words and pairs of neighbouring words. A count is stored as its binary
order of magnitude q: the n-gram is put into the filter once for each level from 1 to q,
and a reader probes level after level until one is missing. The filter is split into
segments by the n-gram's hash. Each segment is counted and built by one task, which writes it
to the shared checkpoint folder. From there every worker process loads the filter once, so
nothing of it passes through the driver. It holds no n-grams, only about twelve bits for each
stored level, and grows with the corpus. Every pair is stored, also those seen once.

Beside the model's score, each text gets an exact word-frequency score. Counts of the most
frequent words are looked up in a table of fixed size; all other words are joined with the
full counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.common import MIX, TokenHashes, staged, text_bytes, windows
from vatio.sources.storage import new_folder

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and before its start
SMOOTHING = 0.1
BACKOFF = 20.0  # weight of the word's own frequency in the chance of a pair
HEAD_WORDS = 300_000
# tokens that a worker process counts at once, and those behind a segment: they bound its memory
FLUSH_TOKENS = 500_000
SEGMENT_TOKENS = 500_000
PROBES = 4
BITS_PER_LEVEL = 12


def token_arrays(batches: Iterable[pa.RecordBatch], column: int, most: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches with the hashed tokens of each text, the end included; a slice
    ends once it holds ``most`` tokens."""
    hashes = TokenHashes()
    for batch in batches:
        start, found, size = 0, [], 0
        for at, text in enumerate(batch.column(column)):
            found.append(np.append(hashes(text.as_py().lower()), END))
            size += len(found[-1])
            if size >= most or at == batch.num_rows - 1:
                yield batch.slice(start, len(found)), found
                start, found, size = at + 1, [], 0


def _words(tokens: np.ndarray) -> np.ndarray:
    return tokens | np.uint64(1)


def _pairs(texts: list[np.ndarray]) -> np.ndarray:
    """Each token with the one before it; a text begins after an end."""
    joined = np.concatenate([np.array([END]), *texts])
    return windows(joined, 2) & ~np.uint64(1)


def word_counts(docs: DataFrame, text_column: str) -> DataFrame:
    """(word, count) over all texts, words as 64-bit hashes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in token_arrays(batches, 0, FLUSH_TOKENS):
            words, counts = np.unique(np.concatenate(texts), return_counts=True)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], names=["word", "count"])

    found = docs.select(text_bytes(text_column).alias("text")).mapInArrow(run, "word long, count long")
    return found.groupBy("word").agg(F.sum("count").alias("count"))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The words seen at least so many times that no more than ``most`` reach it."""
    times = counts.groupBy("count").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("count")).collect()
    reached = np.cumsum([row["words"] for row in times])
    kept = int(np.searchsorted(reached, most, side="right"))
    return counts.where(F.col("count") >= times[kept - 1]["count"]) if kept else counts.where("false")


@dataclass
class CountFilter:
    """A segmented Bloom filter of n-grams and the binary order of their counts."""

    bits: np.ndarray  # bytes of all segments
    starts: np.ndarray  # first bit of each segment
    sizes: np.ndarray  # bits of each segment
    shift: int  # right shift that turns a key into its segment

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The middle of each key's stored range of counts; 0 where it is not stored."""
        level, alive = np.zeros(len(keys), np.int64), np.arange(len(keys))
        segments = (keys >> np.uint64(self.shift)).astype(np.int64) if self.shift < 64 else np.zeros(len(keys), np.int64)
        while len(alive):
            places = _places(keys[alive], int(level[alive[0]]) + 1, self.sizes[segments[alive]])
            places += self.starts[segments[alive]]
            alive = alive[((self.bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=0)]
            level[alive] += 1
        return np.where(level > 1, 0.75 * 2.0**level - 0.5, level)


def _places(keys: np.ndarray, level: int, sizes: np.ndarray) -> np.ndarray:
    mixed = (keys ^ np.uint64(level * 0xBF58476D1CE4E5B9 % 2**64)) * MIX
    mixed ^= mixed >> np.uint64(29)
    mixed *= MIX
    low, high = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32)
    probes = np.arange(PROBES, dtype=np.uint64)[:, None]
    spread = (high + probes * (low | np.uint64(1))) & np.uint64(0xFFFFFFFF)
    return ((spread * sizes.astype(np.uint64)) >> np.uint64(32)).astype(np.int64)


def build_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter bytes for one segment's partial counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys, counts = keys[first], np.add.reduceat(counts.astype(np.int64), first)
    levels = np.log2(counts).astype(np.int64) + 1
    size = max(64, -(-BITS_PER_LEVEL * int(levels.sum()) // 8) * 8)
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        part = keys[levels >= level]
        bits[_places(part, level, np.full(len(part), size))] = True
    return np.packbits(bits, bitorder="little")


_loaded: dict[str, CountFilter] = {}


def load_filter(folder: str, bits: int) -> CountFilter:
    """Read a filter of 2**bits segments that ``store_filter`` wrote; a worker process keeps
    the last one. Other file systems than local ones are reached through pyarrow."""
    if folder not in _loaded:
        _loaded.clear()
        files, path = fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")
        stored = dataset.dataset(path, filesystem=files, format="parquet")
        sizes = np.full(1 << bits, 64, np.int64)  # a segment without n-grams is empty
        for batch in stored.to_batches(columns=["segment", "size"]):
            sizes[batch.column("segment").to_numpy()] = batch.column("size").to_numpy()
        starts = np.cumsum(sizes) - sizes
        joined = np.zeros(int(sizes.sum()) // 8, np.uint8)
        for batch in stored.to_batches(columns=["segment", "bits"], batch_size=1, batch_readahead=1, fragment_readahead=1):
            for segment, made in zip(batch.column("segment").to_pylist(), batch.column("bits")):
                start = int(starts[segment]) // 8
                joined[start : start + int(sizes[segment]) // 8] = np.frombuffer(made.as_buffer(), np.uint8)
        _loaded[folder] = CountFilter(joined, starts, sizes, 64 - bits)
    return _loaded[folder]


def store_filter(docs: DataFrame, text_column: str, tokens: int) -> tuple[str, int]:
    """Count words and pairs over all texts and build their filter, segment by segment.
    Returns its folder and the binary logarithm of the number of segments."""
    bits = max(0, -(-tokens // SEGMENT_TOKENS) - 1).bit_length()
    shift = 64 - bits

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _loaded.clear()  # an earlier model is of no more use to this process
        for _, texts in token_arrays(batches, 0, FLUSH_TOKENS):
            keys, counts = np.unique(np.concatenate([_words(np.concatenate(texts)), _pairs(texts)]), return_counts=True)
            edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(shift % 64))
            parts = zip(np.split(keys, edges), np.split(counts.astype(np.uint32), edges))
            rows = [(k, a.tobytes(), b.tobytes()) for k, (a, b) in enumerate(parts) if len(a)]
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["segment", "keys", "counts"])

    def build(key: tuple, group: pa.Table) -> pa.Table:
        _loaded.clear()
        join = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), kind)
        made = build_segment(join("keys", np.uint64), join("counts", np.uint32))
        columns = {"segment": [key[0].as_py()], "size": [8 * len(made)], "bits": [made.tobytes()]}
        return pa.table(columns, schema=pa.schema([("segment", pa.int64()), ("size", pa.int64()), ("bits", pa.binary())]))

    counted = docs.select(text_bytes(text_column).alias("text")).mapInArrow(run, "segment long, keys binary, counts binary")
    folder = new_folder(docs.sparkSession, "count-filter")
    counted.groupBy("segment").applyInArrow(build, "segment long, size long, bits binary").write.parquet(folder)
    return folder, bits


def score_texts(
    docs: DataFrame,
    training: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    head_words: int = HEAD_WORDS,
) -> DataFrame:
    """Score every text of ``docs`` with a model of the texts of ``training``.

    Tokens are the words in lower case (A to Z only) and one end per text. Returns the id,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by exact word frequencies, 0.1 added to each count) and ``score``
    (log10 probability of the text under the model). A null or empty text is one end; rows
    that repeat an id are scored one by one; an empty table gives no rows, and without
    training texts every word is equally unlikely.
    """
    counts = staged(word_counts(training, text_column), "word-counts")
    distinct, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()
    head = frequent_words(counts, head_words).toPandas()
    order = np.argsort(head["word"].to_numpy(np.int64).view(np.uint64))
    known = head["word"].to_numpy(np.int64).view(np.uint64)[order], head["count"].to_numpy(np.float64)[order]
    frequent = docs.sparkSession.sparkContext.broadcast(known)
    stored = store_filter(training, text_column, total)
    mass = total + SMOOTHING * (distinct + 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, (head_keys, head_counts) = load_filter(*stored), frequent.value
        for part, texts in token_arrays(batches, 1, 300_000):
            starts = np.cumsum([0, *map(len, texts[:-1])])
            words, at = np.unique(np.concatenate(texts), return_inverse=True)
            pairs, pair_at = np.unique(_pairs(texts), return_inverse=True)
            place = np.minimum(np.searchsorted(head_keys, words), max(len(head_keys) - 1, 0))
            found = head_keys[place] == words if len(head_keys) else np.zeros(len(words), bool)
            exact = np.where(found, np.log10((head_counts[place] if len(head_keys) else 0.0) + SMOOTHING) - np.log10(mass), 0.0)
            single = grams.counts(_words(words))
            before = np.append(grams.counts(_words(np.array([END]))), single[at][:-1])
            chance = (single[at] + SMOOTHING) / mass
            together = np.minimum(grams.counts(pairs)[pair_at], before)
            score = np.log10((together + BACKOFF * chance) / (before + BACKOFF))
            rare = [tokens[~known_here] for tokens, known_here in zip(texts, np.split(found[at], starts[1:]))]
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, rare)]), pa.int32()), pa.array(np.concatenate(rare).view(np.int64))
            )
            sums = [np.add.reduceat(v, starts) for v in (found[at].astype(np.int64), exact[at], score)]
            sizes = np.array([len(t) for t in texts], np.int64)
            yield pa.record_batch([part.column(0), *map(pa.array, (sizes, *sums)), lists], names=names)

    names = ["id", "n_tokens", "known", "exact", "score", "rare"]
    rows = docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, known long, exact double, score double, rare array<long>"
    scored = staged(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")

    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    count = F.coalesce("count", F.lit(0))
    added = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((count + SMOOTHING) / mass)).alias("more"),
    )
    return scored.join(added, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("exact") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        "score",
    )
