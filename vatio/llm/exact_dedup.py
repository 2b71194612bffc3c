"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. Equal blocks get one integer
name, the lowest number of a row that holds the block. Then neighbouring names are paired
and equal pairs get one name again, until each document is left with a single name. Names
come from comparing contents, never from hashes, so two documents share their last name
exactly when their texts are equal. Only built-in Spark functions run.

A text of n blocks takes about log2(n) pairing rounds, and a round moves only integers.
Equal blocks are combined before they are shuffled, and the joins that hand the names back
can be split by Spark where one block is very frequent.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.llm.common import staged

BLOCK_BYTES = 4096


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else; null becomes the empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _blocks(content: Column, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(content), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda start: F.substring(content, start, F.lit(size)))


def _name_blocks(docs: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """(row, id, digest, at, width, name): one row per block; ``row`` numbers the blocks."""
    # numbered before the blocks are unfolded, so that all blocks of a text share the number
    texts = docs.select(
        F.monotonically_increasing_id().alias("doc"),
        F.col(id_column).alias("id"),
        ascii_lower(F.col(text_column)).cast("binary").alias("content"),
    )
    blocks = texts.select(
        "doc",
        "id",
        F.sha2("content", 256).alias("digest"),
        F.ceil(F.greatest(F.octet_length("content"), F.lit(1)) / size).alias("width"),
        F.posexplode(_blocks(F.col("content"), size)).alias("at", "block"),
    ).withColumn("row", F.monotonically_increasing_id())
    names = blocks.groupBy("block").agg(F.min("row").alias("name"))
    named = blocks.join(names, "block")
    first = F.col("at") == 0
    return named.select(
        "doc", "row", "at", "width", "name", F.when(first, F.col("id")).alias("id"), F.when(first, F.col("digest")).alias("digest")
    )


def _name_pairs(level: DataFrame) -> DataFrame:
    """Replace the names at places 2k and 2k+1 of each document by one name at place k."""
    left = F.col("at") % 2 == 0
    pairs = level.groupBy("doc", F.floor(F.col("at") / 2).alias("at")).agg(
        F.min(F.when(left, F.col("row"))).alias("row"),
        F.min(F.when(left, F.col("name"))).alias("a"),
        F.coalesce(F.min(F.when(~left, F.col("name"))), F.lit(-1)).alias("b"),
    )
    pairs = staged(pairs, "name-pairs")
    names = pairs.groupBy("a", "b").agg(F.min("row").alias("name"))
    return staged(pairs.join(names, ["a", "b"]).select("doc", "row", "at", "name"), "names")


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per document with the document that stands for its text.

    Texts are equal when they are identical after lower-casing A to Z. Returns the id,
    ``keep_id`` (largest id of the equal texts), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. A null text counts as empty, and all empty
    texts are equal. Null ids sort lowest. Where rows repeat an id with the same text,
    exactly one of them is kept. Other columns are ignored; an empty table gives none.
    """
    blocks = staged(_name_blocks(docs, id_column, text_column, block_bytes), "block-names")
    level = blocks.where("width > 1").select("doc", "row", "at", "name")
    widest = blocks.agg(F.max("width")).first()[0] or 1
    while widest > 1:
        level = _name_pairs(level)
        widest = -(-widest // 2)
    heads = blocks.where("at = 0")
    whole = heads.where("width = 1").select("doc", "id", "digest", "width", "name")
    longer = heads.where("width > 1").select("doc", "id", "digest", "width").join(level.select("doc", "name"), "doc")
    identities = whole.unionByName(longer)
    groups = identities.groupBy("width", "name").agg(
        F.max(F.struct("id", "doc")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    return identities.join(groups, ["width", "name"]).select(
        F.col("id").alias(id_column),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("doc") == F.col("keep.doc")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that ``exact_duplicates`` keeps, with all their columns. Nulls, repeated
    rows and empty tables are treated as there."""
    kept = exact_duplicates(docs, id_column, text_column).where("kept").select(
        F.col(id_column).alias("kept_id"), F.col("text_sha256").alias("kept_digest")
    )
    digest = F.sha2(ascii_lower(F.col(text_column)).cast("binary"), 256)
    marked = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), digest.alias("digest"))
    same = marked["digest"].eqNullSafe(kept["kept_digest"]) & marked["id"].eqNullSafe(kept["kept_id"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
