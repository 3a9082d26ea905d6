"""Find documents with equal texts by Grace hash partitioning.

Texts are equal when they are identical but for ASCII white space. Records go to
buckets by the hash of that content: Spark's shuffle deals them out by the first
digits and its spilling sort by all further ones. A task reads its buckets in that
order into an open-addressing table whose keys are the complete contents, so
hashes that collide never join two texts. Whenever the table is full, it is
emptied at the next change of the hash. So memory stays bounded however many
records a task gets.

Each task first joins the copies that it meets itself. A text that a third of all
rows share so reaches its bucket once per task, not once per row.

Of equal texts, the row with the most characters stays, then that with the
smallest doc_id.

Defined cases: null texts count as empty, and all blank texts are equal; a null
doc_id comes after all others; rows with the same doc_id and text stand for one
document and share its verdict, and ``deduplicate`` leaves one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm import text as T

TABLE_BYTES = 32 << 20
_SPACE = b" \t\n\x0b\x0c\r"


def _contents(piece: pa.RecordBatch) -> Iterator[bytes]:
    data, offsets = T.utf8(piece.column("text"))
    raw = data.tobytes()
    return (raw[a:b].translate(None, _SPACE) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))


def _characters(piece: pa.RecordBatch) -> np.ndarray:
    data, offsets = T.utf8(piece.column("text"))
    return T.per_row((data & 0xC0) != 0x80, offsets)


def add_digest(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``digest``, the SHA-256 of the content, and ``characters`` of the whole text."""

    def measure(piece: pa.RecordBatch) -> dict[str, object]:
        return {"digest": [hashlib.sha256(x).digest() for x in _contents(piece)], "characters": _characters(piece)}

    return T.add_columns(docs, measure, "digest binary, characters long", keep)


class _Table:
    """Contents with the rank of their best row, its doc_id, and the number of rows."""

    def __init__(self) -> None:
        self.rows: dict[bytes, tuple[tuple, int]] = {}
        self.size = 0

    def add(self, content: bytes, characters: int, doc_id: int | None, rows: int) -> None:
        rank = (-characters, doc_id is None, doc_id)
        known = self.rows.get(content)
        if known is None:
            self.size += len(content) + 200
            self.rows[content] = rank, rows
        else:
            self.rows[content] = min(rank, known[0]), rows + known[1]

    def empty(self) -> Iterator[tuple[bytes, int, int | None, int]]:
        found = [(content, -rank[0], rank[2], rows) for content, (rank, rows) in self.rows.items()]
        self.__init__()
        yield from found


def _record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Records in batches of bounded size, with the hash that deals them out."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        content, characters, doc_id, n = zip(*held, strict=True)
        hashes = pa.array([xxhash.xxh3_64_intdigest(x) - (1 << 63) for x in content], pa.int64())
        columns = [hashes, pa.array(content, pa.binary()), pa.array(characters, pa.int64()), pa.array(doc_id, pa.int64()), pa.array(n, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["hash", "content", "characters", "doc_id", "n"])

    for row in rows:
        held.append(row)
        size += len(row[0])
        if size > T.PIECE_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def equal_groups(docs: DataFrame) -> DataFrame:
    """Texts that several rows share: (digest, keep_id, group_size)."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            table = _Table()
            for piece in T.pieces(batches):
                for content, characters, doc_id in zip(_contents(piece), _characters(piece).tolist(), piece.column("doc_id").to_pylist(), strict=True):
                    table.add(content, characters, doc_id, 1)
                if table.size > TABLE_BYTES:
                    yield from table.empty()
            yield from table.empty()

        yield from _record_batches(rows())

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, last = _Table(), None

        def shared() -> pa.RecordBatch:
            found = [(hashlib.sha256(content).digest(), doc_id, n) for content, _, doc_id, n in table.empty() if n > 1]
            columns = zip(*found, strict=True) if found else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()), strict=True)], ["digest", "keep_id", "group_size"])

        for batch in batches:
            for start in range(0, len(batch), 256):
                for hashed, *row in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True):
                    if hashed != last and table.size > TABLE_BYTES:
                        yield shared()
                    last = hashed
                    table.add(*row)
        yield shared()

    records = docs.select("doc_id", "text").mapInArrow(combine, "hash long, content binary, characters long, doc_id long, n long")
    return records.repartition(F.col("hash")).sortWithinPartitions("hash").mapInArrow(settle, "digest binary, keep_id long, group_size long")


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest."""
    found = add_digest(docs, ["doc_id"]).join(equal_groups(docs), "digest", "left")
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "digest",
    )


def deduplicate(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text."""
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    marked = add_digest(docs.withColumnsRenamed({c: f"_{c}" for c in ("digest", "characters") if c in docs.columns}))
    same = marked["doc_id"].eqNullSafe(kept["_id"]) & (marked["digest"] == kept["_digest"])
    names = {f"_{c}": c for c in ("digest", "characters") if c in docs.columns}
    left = marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "digest"])
    return left.drop("digest", "characters").withColumnsRenamed(names).select(*docs.columns)
