"""Web archives: write WARC files with an index, read records back by byte range.

Each task writes its pages to one archive file, every record as a gzip member of its own,
and notes the record's offset, length, URL and digest. These notes are the index, a stored
table. A reader takes any selection of index rows, sorts it by file and offset, joins
neighbouring ranges into one read and unpacks the records, so a few records cost a few
reads and a whole archive is read front to back.

A payload that is stored already becomes a revisit record that names the record holding
it. A task that runs again writes a new file; the index holds only finished tasks, so an
abandoned file is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.common import staged, text_bytes
from vatio.sources.storage import new_folder

LEAST_SHARED_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
SLICE_BYTES = 64 << 20


def record(key: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record holding an HTTP response, or a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    head += [f"WARC-Record-ID: <urn:page:{key}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\s\x00-\x1f]", lambda found: quote(found[0]), url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head.append(f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one record: type, url, refers_to, digest, payload and its full size."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    digest = hashlib.sha1(payload).hexdigest() if response else stated
    if digest != stated:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "record_type": fields["WARC-Type"],
        "url": fields.get("WARC-Target-URI"),
        "refers_to": fields["WARC-Refers-To"][len("<urn:page:") : -1] if not response else None,
        "payload_digest": digest,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": payload if response else None,
    }


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    least_shared_bytes: int = LEAST_SHARED_BYTES,
) -> DataFrame:
    """Archive pages under ``folder`` (default: a new one under the shared checkpoint
    folder) and return the stored index: file, offset, length, id, url, payload_digest.

    The folder is a URI that pyarrow can open on every executor. Among equal payloads of at
    least ``least_shared_bytes`` the page with the largest id holds the payload and the
    others refer to it. A null html is an empty payload, a null url is left out, rows that
    repeat an id get a record each, and an empty table gives an empty index.
    """
    spark = pages.sparkSession
    root = folder or new_folder(spark, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = text_bytes(html_column)
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"), F.sha1(payload).alias("payload_digest")
    )
    shared = (
        rows.where(F.octet_length("payload") >= least_shared_bytes)
        .groupBy("payload_digest")
        .agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("payload_digest", "holder")
    )
    # stored first, so that its size is known when Spark plans the join with the pages
    marked = rows.join(staged(shared, "shared-payloads"), "payload_digest", "left").select(
        "id", "url", "payload", "payload_digest", F.when(F.col("holder") != F.col("id"), F.col("holder").cast("string")).alias("refers_to")
    )
    index = "file string, offset long, length long, id string, url string, payload_digest string"

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(root if "://" in root else f"file://{root.removeprefix('file:')}")
        fs.create_dir(base, recursive=True)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            notes = []
            for key, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = packer.compress(record(str(key), url, html, digest, refers_to, date)) + packer.flush()
                out = out or fs.open_output_stream(f"{base}/{name}", compression=None)
                out.write(data)
                notes.append((f"{root}/{name}", offset, len(data), None if key is None else str(key), url, digest))
                offset += len(data)
            if notes:
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
                names = ["file", "offset", "length", "id", "url", "payload_digest"]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*notes), kinds)], names=names)
        if out:
            out.close()

    written = marked.mapInArrow(write, index)
    kind = pages.schema[id_column].dataType
    return staged(written.withColumn("id", F.col("id").cast(kind)), "archive-index").withColumnRenamed("id", id_column)


def _ranges(rows: Iterable[tuple], most: int, gap: int) -> Iterator[list[tuple]]:
    """Group (file, offset, length, ...) rows, sorted, into runs worth one read."""
    run: list[tuple] = []
    for row in rows:
        if run and (
            row[0] != run[0][0]
            or row[1] - (run[-1][1] + run[-1][2]) > gap
            or row[1] + row[2] - run[0][1] > most
        ):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def read_records(index: DataFrame, id_column: str = "page_id") -> DataFrame:
    """The archived records of any selection of index rows.

    Returns the id, record_type, url, refers_to, payload_digest and payload_bytes (both of
    the full payload) and the payload, which is null for a revisit. Raises when a stored
    payload does not match its digest.
    """
    kind = index.schema[id_column].dataType
    names = ["id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        name, source = None, None
        for run in _ranges(rows, READ_BYTES, GAP_BYTES):
            if run[0][0] != name:
                name = run[0][0]
                fs, path = pafs.FileSystem.from_uri(name if "://" in name else f"file://{name.removeprefix('file:')}")
                source = fs.open_input_file(path)
            start = run[0][1]
            source.seek(start)
            data = source.read(run[-1][1] + run[-1][2] - start)
            found = []
            for _, offset, length, key in run:
                fields = parse(zlib.decompress(data[offset - start : offset - start + length], 31))
                found.append((key, *(fields[n] for n in names[1:])))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)

    wanted = index.select("file", "offset", "length", F.col(id_column).cast("string").alias("id"))
    # the index is small, but what a task reads for it is not
    slices = index.agg(F.ceil(F.sum("length") / SLICE_BYTES)).first()[0] or 1
    spread = wanted.repartition(slices, "file", F.floor(F.col("offset") / SLICE_BYTES)).sortWithinPartitions("file", "offset")
    schema = "id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    records = spread.mapInArrow(read, schema)
    return records.withColumns({"id": F.col("id").cast(kind), "refers_to": F.col("refers_to").cast(kind)}).withColumnRenamed("id", id_column)
