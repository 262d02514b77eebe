"""Web archives as seekable Zstandard bundles.

A bundle is a WARC file whose records are grouped into independently
compressed frames. A seek table in a skippable last frame gives each frame's
sizes, so any Zstandard reader can unpack the file and an aware one can jump.
The index maps each record's identifier to its file, its frame and its offset
inside the unpacked frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.runtime import materialize, run_folder

FRAME_BYTES = 1 << 20  # unpacked size at which a frame is closed
BUNDLE_BYTES = 64 << 20  # unpacked size at which a file is closed
# Numbers that the public seekable format fixes.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "record_id string, file string, frame int, offset long, length long"
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
_INDEX_ARROW = pa.schema([("record_id", pa.string()), ("file", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())])
_RECORDS_ARROW = pa.schema([*((n, pa.string()) for n in ("record_id", "url", "record_type", "refers_to", "payload_digest")), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: str, url: str, payload: bytes, refers_to: str | None, when: str) -> bytes:
    """One WARC record. A revisit keeps the reply's header and leaves out the payload."""
    kind = "response" if refers_to is None else "revisit"
    reply = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = reply + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {when}",
        "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}", "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[dict]:
    """The records of an unpacked frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:] if line)
        block = frame[end : end + int(head["Content-Length"])]
        reply, _, payload = block.partition(b"\r\n\r\n")
        refers = head.get("WARC-Refers-To")
        yield {
            "record_id": head["WARC-Record-ID"][1:-1], "url": head["WARC-Target-URI"], "record_type": head["WARC-Type"],
            "refers_to": refers and refers[1:-1], "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", reply)[1]), "payload": None if refers else payload,
        }
        at = end + len(block) + 4


class BundleWriter:
    """Writes one bundle; ``close`` returns nothing and leaves a complete file."""

    def __init__(self, folder: str):
        import zstandard

        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = pa.fs.FileSystem.from_uri(self.path)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = files.open_output_stream(path, compression=None)
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.sizes: list[tuple[int, int]] = []
        self.frame, self.size = bytearray(), 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; its frame and its offset in it."""
        if self.frame and len(self.frame) + len(record) > FRAME_BYTES:
            self._flush()
        place = len(self.sizes), len(self.frame)
        self.frame += record
        self.size += len(record)
        return place

    def _flush(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.frame = bytearray()

    def close(self) -> None:
        if self.frame:
            self._flush()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Random access to the frames of a bundle."""

    def __init__(self, path: str):
        files, local = pa.fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(local)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self._read(size - 9 - 8 * count, 8 * count)
        self.sizes = list(struct.iter_unpack("<II", table))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def _read(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)

    def frame(self, i: int) -> bytes:
        import zstandard

        packed, size = self.sizes[i]
        return zstandard.ZstdDecompressor().decompress(self._read(self.starts[i], packed), max_output_size=size)

    def record(self, frame: int, offset: int, length: int) -> dict:
        return next(parse_records(self.frame(frame)[offset : offset + length]))


def mark_revisits(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """Add ``refers_to``: for all pages with equal payloads but that with the
    largest key, this largest key; for it, and for single pages, null.

    Only digests and keys are grouped. A null payload equals an empty one; a
    page whose key is null revisits any other with its payload.
    """
    digest = F.sha1(F.coalesce(F.col(payload), F.lit("")).cast("binary"))
    pages = pages.withColumn("_digest", digest)
    shared = pages.groupBy("_digest").agg(F.max(key).alias("_last"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    marked = pages.join(shared, "_digest", "left")
    return marked.withColumn("refers_to", F.when(~F.col(key).eqNullSafe(F.col("_last")), F.col("_last"))).drop("_digest", "_last")


def write_bundles(pages: DataFrame, folder: str | None = None, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Archive every page and return the index of the records written.

    ``folder`` is a URI that all executors can write to; by default a new one
    in the session's shared folder, which goes when the session ends. Equal
    payloads are stored once, see ``mark_revisits``. A task that is repeated
    writes files of new names, and the index, kept as a table, names only
    those of finished tasks. Null keys, URLs and payloads are written as empty.
    """
    folder = folder or run_folder(pages.sparkSession)
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    rows = mark_revisits(pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(payload).alias("payload")), "key", "payload")
    rows = rows.select(F.col("key").cast("string"), "url", F.col("payload").cast("binary"), F.col("refers_to").cast("string"))
    when = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        bundle, index = None, []
        for batch in batches:
            for row in batch.to_pylist():
                bundle = bundle or BundleWriter(folder)
                name = f"urn:page:{row['key'] or ''}"
                refers = row["refers_to"] and f"urn:page:{row['refers_to']}"
                record = format_record(name, row["url"] or "", row["payload"] or b"", refers, when)
                index.append({"record_id": name, "file": bundle.path, "length": len(record), **dict(zip(("frame", "offset"), bundle.add(record)))})
                if bundle.size >= BUNDLE_BYTES:
                    bundle.close()
                    yield pa.RecordBatch.from_pylist(index, _INDEX_ARROW)
                    bundle, index = None, []
        if bundle:
            bundle.close()
            yield pa.RecordBatch.from_pylist(index, _INDEX_ARROW)

    return materialize(rows.mapInArrow(write, INDEX))


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the indexed bundles, read frame by frame.

    A response's payload is checked against its digest; a damaged one raises
    ``ValueError``. A revisit's payload is null, its size and digest are those
    of the payload it stands for.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // BUNDLE_BYTES))
    # the index is tiny beside the archives, so its own size must not set the number of tasks
    frames = index.select("file", "frame").distinct().repartition(tasks, "file")

    def read(batches):
        opened: dict[str, BundleReader] = {}
        for batch in batches:
            for row in sorted(batch.to_pylist(), key=lambda r: (r["file"], r["frame"])):
                if row["file"] not in opened:
                    opened = {row["file"]: BundleReader(row["file"])}
                records = list(parse_records(opened[row["file"]].frame(row["frame"])))
                for r in records:
                    if r["payload"] is not None and base32_sha1(r["payload"]) != r["payload_digest"]:
                        raise ValueError(f"damaged record {r['record_id']} in {row['file']}")
                yield pa.RecordBatch.from_pylist(records, _RECORDS_ARROW)

    return frames.mapInArrow(read, RECORDS)
