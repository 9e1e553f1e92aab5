"""Web archives as seekable Zstandard bundles of WARC records.

Records are grouped into frames that decompress on their own.  A bundle ends in
the seek table of the seekable Zstandard format, so a reader finds a frame
without the ones before it, and plain Zstandard tools read the whole file.  The
writer returns an index from each record to its bundle, frame and offset there.

A payload that another record holds already is not written again but becomes a
revisit record that refers to it.

Bundles are files in a folder that all executors reach, named anew for every
attempt of a task; the index names only those of attempts that succeeded.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import broadcast_if_small

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id bigint, bundle string, frame int, offset bigint, length bigint"
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _full_uri(spark: SparkSession, folder: str) -> str:
    """The folder with its file system; Spark takes a path without one on the cluster's default."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of (compressed, plain) sizes."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    footer = struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """(start, compressed size) of every frame, from the end of the file."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable Zstandard bundle")
    entries, at = struct.unpack(f"<{2 * count}I", file.read_at(8 * count, size - 9 - 8 * count)), 0
    frames = []
    for length in entries[::2]:
        frames.append((at, length))
        at += length
    return frames


def record_bytes(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~-._')}")
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_records(plain: bytes, at: int = 0) -> Iterator[dict]:
    """The records of a decompressed frame from offset ``at`` on; a response's digest is checked against its payload."""
    while at < len(plain):
        end = plain.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in plain[at:end].decode().split("\r\n")[1:])
        body = plain[end + 4 : end + 4 + int(head["Content-Length"])]
        payload = body[body.index(b"\r\n\r\n") + 4 :]
        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:"))
        if head["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        page, refers_to = (head.get(k, "")[len("<urn:page:") : -1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
        yield {
            "page_id": int(page) if page else None,
            "url": head.get("WARC-Target-URI"),
            "payload_bytes": int(head["X-Payload-Length"]),
            "payload_digest": digest.hex(),
            "record_type": head["WARC-Type"],
            "refers_to": int(refers_to) if refers_to else None,
            "payload": payload,
        }
        at = end + 4 + len(body) + 4


def _digest(least_bytes: int) -> Column:
    """The payload's SHA-1, null for payloads under ``least_bytes``."""
    return F.when(F.octet_length("html") >= least_bytes, F.sha1("html"))


def repeated_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page, digest, refers_to): payloads of at least ``least_bytes`` that a page with a larger id has too."""
    thin = pages.select(F.col("page_id").alias("page"), _digest(least_bytes).alias("digest")).where("digest IS NOT NULL").checkpoint()
    last = thin.groupBy("digest").agg(F.max("page").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # The exchange of its own lets Spark split the join where one payload fills a partition.
    return thin.join(last.hint("rebalance"), "digest").where("page < refers_to").select("page", "digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 1000,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 256 << 20,
    date: str = "2000-01-01T00:00:00Z",
) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as bundles in ``folder`` (a path or URI) and returns their index.

    Null html is an empty payload.  Payloads under ``least_bytes`` are always
    written.  Rows with a null id are written and never refer to others.  Rows
    that share an id are records of their own, judged by their own payloads.
    """
    uri = _full_uri(pages.sparkSession, folder)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    repeats = repeated_payloads(pages, least_bytes).checkpoint()
    same = (F.col("page_id") == F.col("page")) & (_digest(least_bytes) == F.col("digest"))
    rows = pages.join(broadcast_if_small(repeats, 500_000), same, "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(uri)
        store.create_dir(root)
        packer = zstandard.ZstdCompressor(level=3)
        index, frames, plain, places, name, out = [], [], [], [], "", None

        def end_frame() -> None:
            nonlocal plain, places
            data = b"".join(plain)
            packed = packer.compress(data)
            out.write(packed)
            index.extend((page, name, len(frames), at, length) for page, at, length in places)
            frames.append((len(packed), len(data)))
            plain, places = [], []

        def end_bundle() -> None:
            nonlocal frames, out
            if plain:
                end_frame()
            out.write(seek_table(frames))
            out.close()
            frames, out = [], None

        def rows_of_index() -> pa.RecordBatch:
            columns = list(zip(*index, strict=True))
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
            index.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["page_id", "bundle", "frame", "offset", "length"]
            )

        size = 0
        for batch in batches:
            for page, url, html, refers_to in zip(*(batch.column(i) for i in (0, 1, 2, 3)), strict=True):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = record_bytes(page.as_py(), url.as_py(), html.as_py().encode("utf-8", "replace"), refers_to.as_py(), date)
                places.append((page.as_py(), size, len(record)))
                plain.append(record)
                size += len(record)
                if size >= frame_bytes:
                    end_frame()
                    size = 0
                    if sum(f[0] for f in frames) >= bundle_bytes:
                        end_bundle()
                        yield rows_of_index()
        if out is not None:
            end_bundle()
        if index:
            yield rows_of_index()

    return rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX).checkpoint()


def read_archives(index: DataFrame, folder: str, payloads: bool = False, frames_per_task: int = 256) -> DataFrame:
    """All records of the bundles that ``index`` names, frame by frame; with ``payloads`` also their payload.

    A task reads at most ``frames_per_task`` frames, fewer where that leaves cores idle.
    """
    spark = index.sparkSession
    uri = _full_uri(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, frame in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(f"{root}/{name}") as file:
                    start, length = read_seek_table(file)[frame]
                    found = list(parse_records(zstandard.ZstdDecompressor().decompress(file.read_at(length, start))))
                yield pa.RecordBatch.from_pylist([{k: r[k] for k in kinds.names} for r in found], schema=kinds)

    schema = RECORDS + ", payload binary" * payloads
    names = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    kinds = pa.schema([(c.split()[0], names[c.split()[1]]) for c in schema.split(", ")])
    frames = index.select("bundle", "frame").distinct().checkpoint()
    count = frames.count()
    # The list of frames is tiny, so Spark would leave all of it to one task.
    tasks = max(1, min(count, spark.sparkContext.defaultParallelism), -(-count // frames_per_task))
    return frames.repartition(tasks).mapInArrow(read, schema)


def read_record(folder: str, bundle: str, frame: int, offset: int) -> dict:
    """One record by its place in the index; only its frame is read."""
    store, root = fs.FileSystem.from_uri(_full_uri(SparkSession.active(), folder))
    with store.open_input_file(f"{root}/{bundle}") as file:
        start, length = read_seek_table(file)[frame]
        return next(parse_records(zstandard.ZstdDecompressor().decompress(file.read_at(length, start)), offset))
