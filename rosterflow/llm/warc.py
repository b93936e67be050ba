"""WARC archives in seekable Zstandard bundles.

A bundle is a file of independent frames with a table of their sizes at its end, in the public
seekable format. Any frame can be read and unpacked alone, and any Zstandard tool can unpack the
whole. The index names, for each record, its bundle, its frame and its place within the frame.

A page whose payload another one has already is written as a revisit of that page."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.storage import new_folder, written

#: Unpacked size of a frame and packed size of a bundle at which the next one begins.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ID = "urn:x-page:"
_INDEX = "page_id long, bundle string, frame int, frame_start long, frame_bytes long, place long"
_RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def archive(pages: DataFrame, *, least_shared: int = 0, when: dt.datetime | None = None) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) and return the index of the records.

    Bundles go to a folder of their own in the shared work folder. Of pages with equal payloads of
    at least ``least_shared`` bytes, that with the smallest page_id is the response that the others
    refer to. Rows without page_id are responses, and so are all rows of the smallest one. A null
    html is an empty payload, a null url gives a record without target. A task that is run again
    writes bundles of its own; the index names only those of the attempt that counted."""
    folder = new_folder(pages.sparkSession, "warc")
    stamp = (when or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = written(pages.filter("page_id IS NOT NULL").select(
        "page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).distinct(), "digests")
    shared = digests.filter(F.col("size") >= least_shared)
    origins = (shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
               .filter("refers_to < last").drop("last"))
    revisits = shared.join(origins, "digest").filter("page_id != refers_to").select(
        "page_id", F.col("digest").alias("revisited"), "refers_to")
    records = (pages.select("page_id", "url", payload.alias("payload")).join(revisits.hint("merge"), "page_id", "left")
               .withColumn("refers_to", F.when(F.sha1("payload") == F.col("revisited"), F.col("refers_to")))
               .drop("revisited"))
    return written(records.mapInArrow(lambda b: _write(b, folder, stamp), _INDEX), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the bundles that an index names, read frame by frame.

    payload_bytes and payload_digest describe the full payload; that of a revisit is null here."""
    frames = index.select("bundle", "frame_start", "frame_bytes").distinct()
    return frames.repartition("bundle", "frame_start").mapInArrow(_read, _RECORD)


def arrow_uri(path: str) -> str:
    """A path as Arrow names it: Spark calls S3 s3a or s3n, and dbfs is mounted on every worker."""
    scheme, _, place = path.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{place}"
    return f"/dbfs/{place.lstrip('/')}" if scheme == "dbfs" else path


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(path))


def frame_table(bundle: str) -> list[tuple[int, int]]:
    """Start and packed size of each frame, from the table at the end of the file."""
    files, path = _file_system(bundle)
    with files.open_input_file(path) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{bundle} has no seek table")
        entries = struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count))
    table, start = [], 0
    for packed, _ in entries:
        table.append((start, packed))
        start += packed
    return table


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, stamp: str) -> bytes:
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {stamp}",
             *([f"WARC-Target-URI: {' '.join(url.split())}"] if url else []),
             f"WARC-Payload-Digest: sha1:{digest}",
             *([] if refers_to is None else [
                 f"WARC-Refers-To: <{_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]),
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Bundle:
    """A file of frames that is being written."""

    def __init__(self, folder: str) -> None:
        import zstandard
        self.name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = _file_system(self.name)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = files.open_output_stream(path, compression=None)
        self.pack = zstandard.ZstdCompressor(level=3, write_content_size=True).compress
        self.sizes, self.start = [], 0
        self.records, self.ids, self.filled = [], [], 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.ids.append((page_id, self.filled))
        self.records.append(record)
        self.filled += len(record)

    def end_frame(self) -> pa.RecordBatch:
        """Write the records gathered so far; returns their index rows."""
        packed = self.pack(b"".join(self.records))
        self.file.write(packed)
        rows = [{"page_id": i, "bundle": self.name, "frame": len(self.sizes), "frame_start": self.start,
                 "frame_bytes": len(packed), "place": place} for i, place in self.ids]
        self.sizes.append((len(packed), self.filled))
        self.start += len(packed)
        self.records, self.ids, self.filled = [], [], 0
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("frame_start", pa.int64()),
            ("frame_bytes", pa.int64()), ("place", pa.int64())]))

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()


def _write(batches: Iterator[pa.RecordBatch], folder: str, stamp: str) -> Iterator[pa.RecordBatch]:
    bundle = None
    for batch in batches:
        columns = [batch[name] for name in ("page_id", "url", "payload", "refers_to")]
        for i in range(batch.num_rows):
            page_id, url, payload, refers_to = (c[i].as_py() for c in columns)
            bundle = bundle or _Bundle(folder)
            bundle.add(page_id, _record(page_id, url, payload, refers_to, stamp))
            if bundle.filled >= FRAME_BYTES:
                yield bundle.end_frame()
                if bundle.start >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
    if bundle:
        if bundle.records:
            yield bundle.end_frame()
        bundle.close()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row in batch.to_pylist():
            files, path = _file_system(row["bundle"])
            with files.open_input_file(path) as file:
                frame = unpack(file.read_at(row["frame_bytes"], row["frame_start"]))
            yield pa.RecordBatch.from_pylist(list(_records(frame)), schema=pa.schema([
                ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                ("payload", pa.binary())]))


def _records(frame: bytes) -> Iterator[dict]:
    """The records of an unpacked frame."""
    at = 0

    def number(value: str | None) -> int | None:
        digits = (value or "").removeprefix(f"<{_ID}").removesuffix(">")
        return int(digits) if digits else None

    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        at = end + 4 + int(fields["Content-Length"]) + 4
        block = frame[end + 4:at - 4]
        http, _, payload = block.partition(b"\r\n\r\n")
        kind = fields["WARC-Type"]
        yield {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
               "payload_bytes": int(http.rpartition(b": ")[2]), "record_type": kind,
               "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
               "refers_to": number(fields.get("WARC-Refers-To")), "payload": payload if kind == "response" else None}
