"""WARC archives as seekable Zstandard bundles.

A bundle is one file of independent Zstandard frames. Each frame holds a few
records; a footer in a skippable frame, the seek table of the Zstandard seekable
format, lists the size of every frame, and the frame before it maps record ids to
a frame and an offset in it. So one record is read by decompressing one frame,
while plain ``zstd -d`` still gives the whole archive.

Pages with equal payloads are archived once: the one with the smallest id is a
``response``, the others are ``revisit`` records that name it. Payloads shorter
than ``MIN_SHARED`` bytes are always responses.

Bundles are written by Spark's text writer, whose line separator is set to the
four bytes that end a seek table. So they go to any file system that Spark knows,
are committed as a whole, and a lost task is run again.

Defined cases: a null payload counts as empty; a null page id is kept as null; of
rows that repeat the smallest id with the same payload, each is a response; an
empty table gives an archive without records.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SHARED = 100  # bytes
FRAME_BYTES = 1 << 20  # of records, before compression
BUNDLE_BYTES = 64 << 20
SEEK_MAGIC = struct.pack("<I", 0x8F92EAB1)
_TABLE_HEAD, _INDEX_HEAD = struct.pack("<I", 0x184D2A5E), struct.pack("<I", 0x184D2A50)
_END = b"\r\n\r\n"


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as records: page_id, url, payload, digest, refers_to (null for responses)."""
    records = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = (
        records.where(F.octet_length("payload") >= MIN_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return records.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    body = b"" if refers_to is not None else payload
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Payload-Length: {len(payload)}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]),
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(head).encode() + _END + body + _END


class Bundle:
    """Gathers records into frames."""

    def __init__(self) -> None:
        self.out, self.frame = io.BytesIO(), io.BytesIO()
        self.sizes: list[tuple[int, int]] = []
        self.index: list[tuple[int | None, int, int]] = []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, page_id: int | None, record: bytes) -> None:
        self.index.append((page_id, len(self.sizes), self.frame.tell()))
        self.frame.write(record)
        if self.frame.tell() >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.frame.tell():
            packed = self.packer.compress(self.frame.getvalue())
            self.out.write(packed)
            self.sizes.append((len(packed), self.frame.tell()))
            self.frame = io.BytesIO()

    def finish(self) -> bytes:
        """The whole file but for the last four bytes, ``SEEK_MAGIC``."""
        self.end_frame()
        index = self.packer.compress(json.dumps(self.index).encode())
        self.out.write(_INDEX_HEAD + struct.pack("<I", len(index)) + index)
        self.sizes.append((len(index) + 8, 0))
        table = b"".join(struct.pack("<II", *x) for x in self.sizes) + struct.pack("<IB", len(self.sizes), 0)
        self.out.write(_TABLE_HEAD + struct.pack("<I", len(table) + 4) + table)
        return self.out.getvalue()


def write_archive(records: DataFrame, path: str) -> None:
    """Write records (see ``with_revisits``) as bundles into the new folder ``path``."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = Bundle(), 0
        for batch in batches:
            for start in range(0, len(batch), 64):
                for row in zip(*(c.to_pylist() for c in batch.slice(start, 64).columns), strict=True):
                    current.add(row[0], _record(*row))
                    held += len(row[2])
                    if held >= BUNDLE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array([current.finish()], pa.binary())], ["bundle"])
                        current, held = Bundle(), 0
        if current.index:
            yield pa.RecordBatch.from_arrays([pa.array([current.finish()], pa.binary())], ["bundle"])

    files = records.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(bundle, "bundle binary")
    writer = files.select(F.col("bundle").cast("string").alias("value")).write.option("maxRecordsPerFile", 1)
    writer.option("encoding", "ISO-8859-1").option("lineSep", SEEK_MAGIC.decode("latin-1")).text(path)


def _footer(bundle: bytes) -> list[tuple[int, int, int]]:
    """Start, packed and plain size of every frame, the index last."""
    n, flags, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != struct.unpack("<I", SEEK_MAGIC)[0]:
        raise ValueError("not a seekable bundle: its footer is missing")
    width = 12 if flags & 0x80 else 8
    table = bundle[-9 - n * width : -9]
    found, start = [], 0
    for k in range(n):
        packed, plain = struct.unpack_from("<II", table, k * width)
        found.append((start, packed, plain))
        start += packed
    return found


def _frame(bundle: bytes, frame: tuple[int, int, int]) -> bytes:
    start, packed, _ = frame
    return zstandard.ZstdDecompressor().decompress(bundle[start : start + packed])


def _index(bundle: bytes, frames: list[tuple[int, int, int]]) -> list[tuple[int | None, int, int]]:
    start, packed, _ = frames[-1]
    return json.loads(zstandard.ZstdDecompressor().decompress(bundle[start + 8 : start + packed]))


def _parse(frame: bytes, offset: int) -> tuple[dict[str, str], bytes]:
    """Headers and body of the record at ``offset``."""
    stop = frame.index(_END, offset)
    head = dict(line.split(": ", 1) for line in frame[offset:stop].decode().split("\r\n")[1:])
    start = stop + len(_END)
    return head, frame[start : start + int(head["Content-Length"])]


def read_record(bundle: bytes, page_id: int) -> tuple[dict[str, str], bytes]:
    """One record of a bundle by its id, from a single frame."""
    frames = _footer(bundle)
    for known, frame, offset in _index(bundle, frames):
        if known == page_id:
            return _parse(_frame(bundle, frames[frame]), offset)
    raise KeyError(page_id)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records: page_id, url, record_type, refers_to, payload_bytes, payload_digest, body.

    The digest of a response is computed from the body that was read, and the
    task fails if it isn't the one that the record states.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, body binary"
    number = lambda urn: int(urn[10:-1]) if urn and urn != "<urn:page:>" else None

    def records(bundle: bytes) -> Iterator[pa.RecordBatch]:
        frames = _footer(bundle)
        places: dict[int, list[int]] = {}
        for _, frame, offset in _index(bundle, frames):
            places.setdefault(frame, []).append(offset)
        for frame, offsets in places.items():
            plain, rows = _frame(bundle, frames[frame]), []
            for offset in offsets:
                head, body = _parse(plain, offset)
                stated, size = head["WARC-Payload-Digest"].removeprefix("sha256:"), int(head["WARC-Payload-Length"])
                if head["WARC-Type"] == "response" and (hashlib.sha256(body).hexdigest(), len(body)) != (stated, size):
                    raise ValueError(f"damaged record {head['WARC-Record-ID']}")
                rows.append((number(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"], number(head.get("WARC-Refers-To")), size, stated, body))
            names = [x.split()[0] for x in schema.split(", ")]
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in batch.column("content"):
                yield from records(bundle.as_py())

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInArrow(read, schema)
