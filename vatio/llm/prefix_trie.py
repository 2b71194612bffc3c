"""The trie of conversation beginnings: which turns many conversations share, and what is
saved by processing each shared beginning once.

A node is a distinct sequence of first turns. It is known by a 128-bit digest that grows
turn by turn (``digest * base + turn``, in two lanes), so the digests of a long conversation
can be computed in pieces and put together. The steps:

1. All turns are sorted into parts of similar size by conversation and turn. Each part
   computes the digests of the beginnings that it holds. A part border cuts at most one
   conversation; what the next part must know of it is one row per part.
2. One grouping over the digests enumerates the nodes and counts their conversations. A
   node belongs to the shard of its smallest conversation.
3. Each shard puts the nodes on its conversations' paths into a table without gaps or
   collisions (a minimal perfect hash; every lookup compares the stored digest), scatters
   the values of its own nodes into flat arrays, and adds them up through an array of parent
   slots, deepest nodes first.
4. Sums of a node over several shards are added.

Shards are parts, so neither a very common first turn nor a very long conversation gathers
in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.common import MIX, staged
from vatio.operators.joins import salted_join

BASES = (0xD6E8FEB86659FD93, 0x9FB21C651E98DF25)
INVERSES = tuple(pow(base, -1, 1 << 64) for base in BASES)
WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BITS = 16  # conversations of a chunk share all but the last 16 bits of their id

Batches = Iterable[pa.RecordBatch]


def _powers(base: int, count: int) -> np.ndarray:
    """base**0 up to base**(count - 1), modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class SlotTable:
    """A minimal perfect hash over distinct 128-bit keys: n keys get the slots 0 to n - 1.

    Keys that are alone at their place of a level take the next free slots; the others try
    again in the next level under another hash."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []
        self.keys = np.empty_like(keys)
        taken, left = 0, keys
        while len(left):
            size = 2 * len(left)
            places = self._places(left, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.levels.append((size, slots))
            placed = alone[places]
            self.keys[slots[places[placed]]] = left[placed]
            taken, left = taken + int(alone.sum()), left[~placed]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] + np.uint64(level)) * MIX
        mixed ^= (mixed >> np.uint64(31)) ^ keys[:, 1]
        return ((mixed * MIX) >> np.uint64(16)) % np.uint64(size)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that are not in the table."""
        found = np.full(len(keys), -1)
        for level, (size, slots) in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            found[open_] = slots[self._places(keys[open_], level, size)]
        same = (found >= 0) & (self.keys[found] == keys).all(axis=1) if len(self.keys) else np.zeros(len(keys), bool)
        return np.where(same, found, -1)


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().to_numpy(zero_copy_only=False)


def _lanes(table: pa.Table, names: tuple[str, str] = ("a", "b")) -> np.ndarray:
    return np.stack([_column(table, name).astype(np.int64).view(np.uint64) for name in names], axis=1)


def _signed(lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.ascontiguousarray(lanes[:, k]).view(np.int64) for k in (0, 1))


DIGESTS = "part int, conv_id bigint, step bigint, a bigint, b bigint, ta bigint, tb bigint, words bigint, ends boolean, tail boolean"


def _digest_part(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Digests of the beginnings within one sorted part, each conversation from its first
    turn in the part; ``step`` counts these turns."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    conv, rows = _column(table, "conv_id"), np.arange(table.num_rows)
    begins = np.concatenate([[True], conv[1:] != conv[:-1]])
    start = np.maximum.accumulate(np.where(begins, rows, 0))
    step = rows - start
    turns = np.frombuffer(b"".join(table.column("turn_hash").to_pylist()), np.uint64).reshape(-1, 2)
    digests = np.empty_like(turns)
    for lane in (0, 1):
        sums = np.cumsum(turns[:, lane] * _powers(INVERSES[lane], step.max() + 1)[step])
        before = np.concatenate([np.zeros(1, np.uint64), sums])[start]
        digests[:, lane] = (sums - before) * _powers(BASES[lane], step.max() + 1)[step]
    ends = np.concatenate([begins[1:], [True]])
    (a, b), (ta, tb) = _signed(digests), _signed(turns)
    out = pa.table(
        {"part": table.column("part"), "conv_id": conv, "step": step, "a": a, "b": b, "ta": ta, "tb": tb,
         "words": table.column("words"), "ends": ends, "tail": rows == rows[-1]}
    )
    yield from out.to_batches(max_chunksize=100_000)


def _sorted_digests(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conversation and beginning, the empty one included, in sorted parts."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    # the role's length keeps role and text apart
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    given = turns.select("conv_id", F.lit(1).alias("level"), "turn", role.alias("role"), text.alias("text"),
                         F.sha2(content.cast("binary"), 256).alias("hex"))
    root = ids.select("conv_id", F.lit(0).alias("level"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                      F.lit("").alias("role"), F.lit("").alias("text"), F.sha2(F.lit(b""), 256).alias("hex"))
    order = ["conv_id", "level", F.asc_nulls_first("turn"), "role"]
    # a short beginning of the text is enough to deal out the rows: equal ones stay together
    dealt = given.unionByName(root).repartitionByRange(*order, F.substring("text", 1, 64))
    hashed = dealt.sortWithinPartitions(*order, "text").select(
        F.spark_partition_id().alias("part"), "conv_id", F.unhex(F.substring("hex", 1, 32)).alias("turn_hash"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    return staged(hashed.mapInArrow(_digest_part, DIGESTS), "beginnings")


def _joined_digests(local: DataFrame) -> tuple[DataFrame, list[dict]]:
    """The digests of whole beginnings, and the places where a conversation goes on in the
    next part (at most one per part)."""
    firsts = {r["part"]: r["conv_id"] for r in local.where("step = 0").groupBy("part").agg(F.min("conv_id").alias("conv_id")).collect()}
    tails = sorted(local.where("tail").collect(), key=lambda r: r["part"])
    known: dict[int, tuple] = {}  # part -> conversation, depth and digest that it continues
    cuts, unended = [], set()
    for tail, following in zip(tails, tails[1:]):
        if firsts[following["part"]] != tail["conv_id"]:
            continue
        depth, digest = tail["step"], [tail["a"] % 2**64, tail["b"] % 2**64]
        before = known.get(tail["part"])
        shard = 2 * tail["part"]
        if before and before[0] == tail["conv_id"]:
            digest = [(d + p * pow(base, depth + 1, 2**64)) % 2**64 for d, p, base in zip(digest, before[2], BASES)]
            depth, shard = depth + before[1] + 1, shard + 1
        known[following["part"]] = (tail["conv_id"], depth, digest)
        unended.add(tail["part"])
        cuts.append({"shard": shard, "next": 2 * following["part"] + 1, "digest": digest})

    def join(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            part, conv, step = (_column(table, c) for c in ("part", "conv_id", "step"))
            digests, turns = _lanes(table), _lanes(table, ("ta", "tb"))
            depth, shard, ends = step.copy(), 2 * part.astype(np.int64), _column(table, "ends").copy()
            for number in np.unique(part):
                here = part == number
                if int(number) in unended:
                    ends &= ~(here & _column(table, "tail"))
                if int(number) in known:
                    conversation, depth_before, before = known[int(number)]
                    here &= conv == conversation
                    for lane in (0, 1):
                        powers = _powers(BASES[lane], int(step[here].max(initial=0)) + 2)
                        digests[here, lane] += np.uint64(before[lane]) * powers[step[here] + 1]
                    depth[here] += depth_before + 1
                    shard[here] += 1
            parents = (digests - turns) * np.array(INVERSES, np.uint64)
            (a, b), (pa_, pb) = _signed(digests), _signed(parents)
            yield pa.record_batch(
                {"shard": shard, "conv_id": conv, "depth": depth, "a": a, "b": b, "pa": pa_, "pb": pb,
                 "words": table.column("words").combine_chunks(), "ends": ends}
            )

    schema = "shard bigint, conv_id bigint, depth bigint, a bigint, b bigint, pa bigint, pb bigint, words bigint, ends boolean"
    return staged(local.mapInArrow(join, schema), "prefixes"), cuts


def _nodes(prefixes: DataFrame) -> DataFrame:
    """One row per distinct beginning; raises if two beginnings share a digest."""
    place = F.struct("depth", "pa", "pb")
    nodes = prefixes.groupBy("a", "b").agg(
        F.min(F.struct("conv_id", "shard")).alias("owner"),
        F.min(place).alias("place"), F.max(place).alias("other"),
        F.max("words").alias("words"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"),
    )
    checked = F.when(F.col("place") == F.col("other"), F.col("place")).otherwise(
        F.raise_error(F.lit("two beginnings share a digest")).cast("struct<depth:bigint,pa:bigint,pb:bigint>")
    )
    nodes = nodes.withColumn("place", checked).select(
        "a", "b", "owner.conv_id", "owner.shard", "place.*", "n_convs",
        (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    return staged(nodes, "nodes")


TOTALS = "a bigint, b bigint, leaves bigint, saved bigint"


def _add_up(table: pa.Table) -> pa.Table:
    """Sums over the subtrees of one shard, for every node on its conversations' paths."""
    given = _column(table, "is_value")
    paths, values = table.filter(pa.array(~given)), table.filter(pa.array(given))
    keys, first = np.unique(_lanes(paths), axis=0, return_index=True)
    slots = SlotTable(keys)
    at = slots.find(keys)
    parent, depth = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
    parent[at] = slots.find(_lanes(paths, ("pa", "pb"))[first])
    depth[at] = _column(paths, "depth")[first]
    parent[depth == 0] = -1
    totals = np.zeros((len(keys), 2), np.int64)
    np.add.at(totals, slots.find(_lanes(values)), np.stack([_column(values, "leaves"), _column(values, "saved")], axis=1))
    deepest_first = np.argsort(-depth, kind="stable")
    borders = np.flatnonzero(np.diff(depth[deepest_first])) + 1
    for level in np.split(deepest_first, borders):
        level = level[parent[level] >= 0]
        np.add.at(totals, parent[level], totals[level])
    a, b = _signed(slots.keys)
    return pa.table({"a": a, "b": b, "leaves": totals[:, 0], "saved": totals[:, 1]})


def _subtree_sums(prefixes: DataFrame, nodes: DataFrame, cuts: list[dict]) -> DataFrame:
    spark = prefixes.sparkSession
    columns = ["shard", "a", "b", "pa", "pb", "depth", "leaves", "saved"]
    paths = prefixes.select(*columns[:6], F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    rows = paths.withColumn("is_value", F.lit(False)).unionByName(nodes.select(*columns).withColumn("is_value", F.lit(True)))
    if cuts:
        # what later parts hold of a cut conversation counts for its beginnings in earlier ones
        pieces = [cut["next"] for cut in cuts]
        sums = nodes.where(F.col("shard").isin(pieces)).groupBy("shard").agg(F.sum("leaves"), F.sum("saved")).collect()
        own = {shard: (leaves, saved) for shard, leaves, saved in sums}
        after: dict[int, tuple[int, int]] = {}
        carried = []
        for cut in reversed(cuts):
            later = [x + y for x, y in zip(own.get(cut["next"], (0, 0)), after.get(cut["next"], (0, 0)))]
            after[cut["shard"]] = tuple(later)
            a, b = (d - 2**64 if d >= 2**63 else d for d in cut["digest"])
            carried.append((cut["shard"], a, b, 0, 0, 0, *later, True))
        rows = rows.unionByName(spark.createDataFrame(carried, rows.schema))
    return rows.groupBy("shard").applyInArrow(_add_up, TOTALS)


def _hash_lists(batches: Batches) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, read in order chunk by chunk."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.record_batch([pa.array(list(c)) for c in zip(*done)], names=["a", "b", "ends_sha256"])
    if node:
        yield pa.record_batch([pa.array([x]) for x in (*node, digest.hexdigest())], names=["a", "b", "ends_sha256"])


def _ended(prefixes: DataFrame) -> DataFrame:
    """For each node where conversations end, the hash of their ids in ascending order."""
    chunk = F.shiftright("conv_id", CHUNK_BITS).alias("chunk")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    chunks = prefixes.where("ends").groupBy("a", "b", chunk).agg(ids.alias("ids"))
    dealt = chunks.repartition("a", "b").sortWithinPartitions("a", "b", "chunk")
    return dealt.mapInArrow(_hash_lists, "a bigint, b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns``
    (conv_id, turn, role, text; other columns are ignored).

    Turns are ordered by ``turn``, nulls first, then by role and text; repeated rows are
    turns of their own. A null role or text counts as empty. Rows without a conv_id belong
    to no conversation. ``ids`` may name further conversations (conv_id), which have no
    turns; they belong to the root alone. An empty table gives an empty result.

    Returns conv_id (the smallest conversation that starts with the sequence), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes without
    children in the subtree), saved_tokens (words of last turns times the further
    conversations that repeat them, summed over the subtree) and ends_sha256 (of the
    ascending, comma-joined ids of the conversations that end there)."""
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    found = turns.select("conv_id")
    if ids is not None:
        found = found.unionByName(ids.select("conv_id").where("conv_id IS NOT NULL"))
    prefixes, cuts = _joined_digests(_sorted_digests(turns, found.distinct()))
    nodes = _nodes(prefixes)

    parent = F.struct("pa", "pb").alias("parent")
    below = nodes.where("depth > 0").select("a", "b", parent)
    children = below.groupBy("parent.pa", "parent.pb").agg(F.count(F.lit(1)).alias("n_children"))
    owners = nodes.select(F.struct(F.col("a").alias("pa"), F.col("b").alias("pb")).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parts = nodes.select("a", "b", "conv_id", "depth", "n_convs")
    for more in (
        children.withColumnsRenamed({"pa": "a", "pb": "b"}),
        # every conversation's first turn has the root as its parent, so this key is always hot
        salted_join(below, owners, "parent", "inner").drop("parent"),
        _subtree_sums(prefixes, nodes, cuts),
        _ended(prefixes),
    ):
        parts = parts.unionByName(more, allowMissingColumns=True)
    return parts.groupBy("a", "b").agg(
        F.max("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_conv_id").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"), F.coalesce(F.max("n_children"), F.lit(0)).cast("long").alias("n_children"),
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    ).drop("a", "b")
