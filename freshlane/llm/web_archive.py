"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is one file of independent frames. Each frame holds some records and
can be read alone. Two skippable frames close the file: an index from record
identifiers to frame and offset, and the seek table with the sizes of all frames,
which is the last thing in the file. Plain Zstandard tools read the records as one
WARC stream.

Spark's own text writer puts the bundles on storage, so any file system that Spark
can write to will do, and repeated or lost tasks leave no half-written bundle.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlane.llm.common import map_batches

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 16 << 20
REVISIT_FROM = 1000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
LAST_BYTE = "\x8f"  # every bundle ends in the seek table's magic number, and so in this byte


def mark_revisits(pages: DataFrame, least_bytes: int = REVISIT_FROM) -> DataFrame:
    """Pages with payload_bytes, payload_digest (SHA-1) and refers_to.

    Of pages with equal payloads of at least ``least_bytes``, that with the largest
    page_id keeps the payload; refers_to names it in the others. Null pages are empty.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(
        "page_id", "url", payload.alias("html"), F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload.cast("binary")).alias("payload_digest"),
    )
    holders = (
        pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    return (
        pages.join(holders, ["payload_digest", "payload_bytes"], "left")
        .withColumn("refers_to", refers).drop("holder")
    )


def record(page_id: object, url: str | None, html: str, digest: str, size: int, refers_to: object) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, whose length field tells the payload's size."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + html.encode()
    header = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url:
        header.append("WARC-Target-URI: " + "".join(f"%{ord(c):02X}" if c <= " " else c for c in url))
    if revisit:
        header += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def bundle(records: list[tuple[object, bytes]]) -> bytes:
    """Frames of records, the index and the seek table."""
    compress = zstandard.ZstdCompressor(level=3, write_content_size=True).compress
    frames, sizes, index, frame = [], [], [], []
    filled = 0

    def close() -> None:
        nonlocal frame, filled
        if frame:
            frames.append(compress(b"".join(frame)))
            sizes.append((len(frames[-1]), filled))
            frame, filled = [], 0

    for name, data in records:
        index.append([name, len(frames), filled, len(data)])
        frame.append(data)
        filled += len(data)
        if filled >= FRAME_BYTES:
            close()
    close()
    listed = compress(json.dumps(index).encode())
    frames.append(struct.pack("<II", SKIPPABLE, len(listed)) + listed)
    sizes.append((len(frames[-1]), 0))
    table = b"".join(struct.pack("<II", *pair) for pair in sizes)
    end = struct.pack("<IBI", len(sizes), 0, SEEKABLE)
    return b"".join(frames) + struct.pack("<II", SKIPPABLE, len(table) + len(end)) + table + end


def seek_table(content: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, read from the end of a bundle."""
    count, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    sizes = struct.iter_unpack("<II", content[-9 - 8 * count : -9])
    out, start = [], 0
    for size, _ in sizes:
        out.append((start, size))
        start += size
    return out


def read_index(content: bytes) -> list[list]:
    """Record identifier, frame, offset in the frame and length of every record of a bundle."""
    start, size = seek_table(content)[-1]
    return json.loads(zstandard.decompress(content[start + 8 : start + size]))


def read_record(content: bytes, frame: int, offset: int, length: int) -> bytes:
    """One record, by decompressing its frame alone."""
    start, size = seek_table(content)[frame]
    return zstandard.decompress(content[start : start + size])[offset : offset + length]


def write_bundles(pages: DataFrame, folder: str) -> None:
    """Write pages from :func:`mark_revisits` as bundles, one folder ``bundle=N`` for each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[object, bytes]] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                data = record(
                    row["page_id"], row["url"], row["html"], row["payload_digest"], row["payload_bytes"], row["refers_to"]
                )
                waiting.append((row["page_id"], data))
                size += len(data)
                if size >= BUNDLE_BYTES:
                    yield pa.RecordBatch.from_pydict({"content": [bundle(waiting)[:-1]]})
                    waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_pydict({"content": [bundle(waiting)[:-1]]})

    # The writer adds a line end to every row; here that is the bundle's own last byte.
    (
        pages.select("page_id", "url", "html", "payload_bytes", "payload_digest", "refers_to")
        .mapInArrow(pack, "content binary")
        .select(F.col("content").cast("string").alias("value"), F.monotonically_increasing_id().alias("bundle"))
        .write.partitionBy("bundle").option("lineSep", LAST_BYTE).option("encoding", "ISO-8859-1").text(folder)
    )


def parse_record(data: bytes) -> dict[str, object]:
    """Type, sizes, digest and reference of a record; a response's digest is taken from its payload."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.rpartition(b"Content-Length: ")[2])
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    digest = stated if revisit else hashlib.sha1(payload).hexdigest()
    if digest != stated or not revisit and size != len(payload):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    name = fields.get("WARC-Refers-To", "").removeprefix("<urn:page:").removesuffix(">")
    return {
        "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
        "refers_to": int(name) if name else None,
    }


def read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of all bundles: page_id, payload size and digest, type and refers_to."""

    def convert(rows: dict[str, list]) -> dict[str, object]:
        out: dict[str, list] = {n: [] for n in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")}
        for content in rows["content"]:
            table, frames = seek_table(content), {}
            for page_id, frame, offset, length in read_index(content):
                if frame not in frames:
                    start, size = table[frame]
                    frames = {frame: zstandard.decompress(content[start : start + size])}
                for name, value in parse_record(frames[frame][offset : offset + length]).items():
                    out[name].append(value)
                out["page_id"].append(page_id)
        return out

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content")
    return map_batches(
        files, convert, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
