"""Similarity join of documents on word n-grams, with Bayesian pruning of candidates.

The similarity of two documents is the Jaccard similarity of their sets of five-word runs.

1. Each document gets a MinHash signature. Documents with the same words are one class from
   then on and are never compared with each other.
2. Signatures are cut into bands. Documents that agree on a whole band meet in its bucket,
   where every pair is judged by its signatures: the MinHash values are compared a few at a
   time, and as soon as the posterior probability that the similarity reaches the threshold
   falls below ``tolerance``, the pair is dropped. The remaining pairs connect documents
   into clusters.
3. Inside a cluster every pair is judged by its signatures again, and the similarity of the
   remaining pairs is computed from the texts. They are counted for each document, and
   they connect the groups.

Large buckets and clusters are cut into blocks, and each task compares one block with
another, so that its size is bounded. Tasks return one row a document, never the pairs.

A pair at the threshold of 0.8 shares none of the 32 bands with a chance of about 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.llm.common import TokenHashes, by_row, staged, text_bytes, windows
from vatio.operators.identity import connected_components
from vatio.operators.joins import salted_join

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
STEP = 16  # MinHash values compared at a time
TOLERANCE = 1e-6
BLOCK = 256  # documents compared with as many others in one task
BLOCK_BYTES = 8_000_000  # of text
PAIRS_AT_A_TIME = 50_000


def word_runs(words: np.ndarray) -> np.ndarray:
    """The hashes of the runs of five words; a shorter text is one run."""
    return windows(words, max(1, min(WORDS, len(words))))


def signature(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The smallest value of each seeded 32-bit hash over a text's n-grams."""
    least, high = np.full(len(seeds), 0xFFFFFFFF, np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(high), 512):
        np.minimum(least, np.multiply.outer(seeds, high[start : start + 512]).min(axis=1), out=least)
    return least


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the fewest matches with which a pair stays.

    With a uniform prior the similarity after m matches in n comparisons follows
    Beta(m+1, n-m+1); it exceeds t with the probability that at most m of n+1 trials with
    chance t succeed."""
    table = {}
    for n in range(STEP, HASHES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        table[n] = m
    return table


def _signatures(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, words_key, size, bands) of each document; a band is four 16-bit MinHash values."""

    def make():
        hashes = TokenHashes()
        seeds = np.random.default_rng(7).integers(1, 2**32, HASHES, np.uint32) | np.uint32(1)

        def row(key, text):
            words = hashes(text.lower())
            least = signature(word_runs(words), seeds)
            return key, xxhash.xxh128_digest(words.tobytes()), len(text), least.astype(np.uint16).view(np.int64)

        return row

    rows = docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text")).where(F.col("id").isNotNull())
    schema = pa.schema([("id", pa.int64()), ("words_key", pa.binary()), ("size", pa.int64()), ("bands", pa.list_(pa.int64()))])
    return rows.mapInArrow(by_row(make, schema), "id long, words_key binary, size long, bands array<long>")


def _in_blocks(members: DataFrame, blocks: Column) -> DataFrame:
    """Each member once for every pair of blocks (i, j) that its own block is part of.
    ``side`` is 0 where a block meets itself, else 1 or 2 for the two blocks."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    met = members.withColumn("blocks", blocks.cast("long")).withColumn("own", own)
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    ends = {"i": F.least("own", "other"), "j": F.greatest("own", "other"), "side": side}
    return met.withColumns(ends).drop("own", "other", "blocks")


def _all_pairs(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of one bucket, in parts; ``ends`` holds for each row where its bucket ends."""
    rows, parts, size = np.arange(len(ends)), [], 0
    for apart in count(1):
        rows = rows[rows + apart < ends[rows]]
        if len(rows):
            parts.append((rows, rows + apart))
            size += len(rows)
        if parts and (size >= PAIRS_AT_A_TIME or not len(rows)):
            yield tuple(map(np.concatenate, zip(*parts)))
            parts, size = [], 0
        if not len(rows):
            return


def likely_pairs(bands: np.ndarray, sides: np.ndarray, ends: np.ndarray, least: dict[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows of one bucket that may reach the threshold, in parts."""
    values = bands.view(np.uint16).reshape(-1, HASHES)
    for a, b in _all_pairs(ends):
        meet = (sides[a] == 0) | (sides[a] != sides[b])
        a, b = a[meet], b[meet]
        matches = np.zeros(len(a), np.int64)
        for n, fewest in least.items():
            part = values[:, n - STEP : n]
            matches += (part[a] == part[b]).sum(axis=1)
            alive = matches >= fewest
            a, b, matches = a[alive], b[alive], matches[alive]
        yield a, b


def connect(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The labels after joining the groups of each a and b; a label is a row of the group."""
    while (labels[a] != labels[b]).any():
        lower = np.minimum(labels[a], labels[b])
        for end in (labels[a], labels[b]):
            np.minimum.at(labels, end, lower)
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _lowest_ids(ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each row the smallest id of its group."""
    lowest = ids.copy()
    np.minimum.at(lowest, labels, ids)
    return lowest[labels]


def _clusters(classes: DataFrame, least: dict[int, int]) -> DataFrame:
    """(id, label) of the documents that likely pairs connect."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, members = batch.column(0).value_lengths().to_numpy(), batch.column(0).flatten()
            ids, sides = members.field("id").to_numpy(), members.field("side").to_numpy()
            bands, labels = members.field("bands").flatten().to_numpy(), np.arange(len(ids))
            for a, b in likely_pairs(bands, sides, np.repeat(np.cumsum(sizes), sizes), least):
                labels = connect(labels, a, b)
            lowest = _lowest_ids(ids, labels)
            moved = ids != lowest
            yield pa.record_batch([pa.array(ids[moved]), pa.array(lowest[moved])], names=["hi", "lo"])

    banded = classes.select("id", F.posexplode("bands").alias("place", "band"))
    sizes = banded.groupBy("place", "band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = staged(banded.join(sizes, ["place", "band"]), "shared-bands")
    met = _in_blocks(shared.join(classes.select("id", "bands"), "id"), F.ceil(F.col("members") / BLOCK))
    buckets = met.groupBy("place", "band", "i", "j").agg(F.collect_list(F.struct("id", "side", "bands")).alias("members"))
    edges = buckets.select("members").where(F.size("members") > 1).mapInArrow(run, "hi long, lo long")
    return staged(connected_components(edges), "clusters")


def similar_pairs(texts: list[bytes], a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the pairs (a, b) of texts reach the threshold; word runs are compared by
    their 64-bit hashes."""
    hashes, found = TokenHashes(), np.zeros(len(a), bool)
    rows, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    runs = [np.unique(word_runs(hashes(texts[row].lower()))) for row in rows]
    sizes = np.array([len(r) for r in runs])
    distinct, codes = np.unique(np.concatenate(runs), return_inverse=True)
    runs, present = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(len(distinct), bool)
    a, b = at[: len(a)], at[len(a) :]
    order = np.argsort(a, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(a[order])) + 1):
        one, others = a[part[0]], b[part]
        present[runs[one]] = True
        starts = np.cumsum(sizes[others]) - sizes[others]
        common = np.add.reduceat(present[np.concatenate([runs[k] for k in others])], starts, dtype=np.int64)
        present[runs[one]] = False
        found[part] = common / (sizes[one] + sizes[others] - common) >= threshold
    return found


def _links(texts: DataFrame, least: dict[int, int], threshold: float) -> DataFrame:
    """(id, lowest, links) for the documents of each two blocks of a cluster: the number of
    similar ones, and the smallest id that they connect it to."""

    def judge(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, sides = group["id"].to_numpy(), group["side"].to_numpy()
        bands = np.concatenate([chunk.flatten().to_numpy() for chunk in group["bands"].chunks])
        parts = list(likely_pairs(bands, sides, np.full(len(ids), len(ids)), least))
        a, b = map(np.concatenate, zip(*parts)) if parts else (np.empty(0, np.int64),) * 2
        if len(a):
            similar = similar_pairs(group["text"].to_pylist(), a, b, threshold)
            a, b = a[similar], b[similar]
        links = np.bincount(np.concatenate([a, b]), minlength=len(ids))
        lowest, linked = _lowest_ids(ids, connect(np.arange(len(ids)), a, b)), links > 0
        return pa.table({"id": ids[linked], "lowest": lowest[linked], "links": links[linked]})

    return texts.groupBy("label", "i", "j").applyInArrow(judge, "id long, lowest long, links long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Group documents that are linked by a similarity of at least ``threshold``.

    Returns one row per id: ``class_id`` (smallest id of the group), ``text_id`` (smallest
    id with the same words), ``copies`` (rows with those words) and ``links`` (all other
    texts that are similar to this one). Words are compared in lower case. Texts of
    fewer than five words are similar only to equal ones, and texts without words (null,
    empty) are one class. Ids are whole numbers; rows with a null id are left out, and rows
    that repeat an id count as one document, placed by its lowest class. An empty table
    gives no rows.
    """
    signed, least = staged(_signatures(docs, id_column, text_column), "signatures"), least_matches(threshold, tolerance)
    words = signed.groupBy("words_key").agg(F.min("id").alias("text_id"), F.count(F.lit(1)).alias("copies"))
    members = staged(signed.select("id", "words_key").join(words, "words_key").select("id", "text_id", "copies"), "word-classes")
    first = members.where("id = text_id").select("id").distinct()
    classes = staged(signed.join(first, "id", "left_semi").dropDuplicates(["id"]).select("id", "size", "bands"), "classes")

    clustered = classes.join(_clusters(classes, least), "id")
    sizes = clustered.groupBy("label").agg(F.count(F.lit(1)).alias("members"), F.sum("size").alias("bytes"))
    placed = staged(salted_join(clustered.select("id", "label", "bands"), sizes, "label", "inner", salt_columns=["id"]), "cluster-members")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_bytes(text_column).alias("text"))
    texts = rows.join(placed, "id").dropDuplicates(["id"])
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("bytes") / BLOCK_BYTES))
    links = staged(_links(_in_blocks(texts, F.greatest(blocks, F.lit(1))), least, threshold), "links")
    groups = connected_components(links.select(F.col("id").alias("hi"), F.col("lowest").alias("lo")))

    counts = links.groupBy(F.col("id").alias("text_id")).agg(F.sum("links").alias("links"))
    placed = members.join(groups.select(F.col("id").alias("text_id"), "label"), "text_id", "left").join(counts, "text_id", "left")
    return placed.groupBy("id").agg(
        F.min(F.coalesce("label", "text_id")).alias("class_id"),
        F.min("text_id").alias("text_id"),
        F.max("copies").alias("copies"),
        F.max(F.coalesce("links", F.lit(0))).alias("links"),
    ).withColumnRenamed("id", id_column)


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one of each group: the one with the smallest id. Rows with a null
    id are kept."""
    found = near_duplicates(docs, id_column, text_column).where(F.col(id_column) != F.col("class_id"))
    return docs.join(staged(found.select(id_column), "near-copies"), id_column, "left_anti").select(*docs.columns)
