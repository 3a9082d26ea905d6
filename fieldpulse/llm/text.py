"""Words of many texts at once, as 64-bit hashes in flat numpy arrays.

Spark hands Python tasks Arrow batches. The functions here cut them into
pieces of bounded size and split and hash all words of a piece with array
operations, so no Python object is made per word. Whole texts are processed,
however long; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECE_BYTES = 1 << 21  # text handed to one call; a longer text comes alone
PIECE_ROWS = 4096
_BLOCK = 1 << 18  # bytes hashed at a time, so that the arrays stay in cache
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_ROW_SALT = np.uint64(0xD6E8FEB86659FD93)


def byte_table(members: Iterable[int], inverted: bool = False) -> np.ndarray:
    """Which of the 256 byte values belong to a class."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return ~table if inverted else table


NOT_SPACE = byte_table([9, 10, 11, 12, 13, 32], inverted=True)
NOT_NEWLINE = byte_table([10], inverted=True)
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = byte_table([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])

SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = SAME_CASE.copy()
LOWER_CASE[65:91] += 32  # A-Z only


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


class _Powers:
    """Powers of the hash multiplier and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
                steps = np.full(max(n, _BLOCK * 2), base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


class Runs(NamedTuple):
    """Words (or lines) of a column: hash, first byte, byte after the last, and each row's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # len(texts) + 1 positions in the other arrays

    def row_of(self) -> np.ndarray:
        """The row index of every word."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the len + 1 offsets of its rows in them."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(at) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def runs(data: np.ndarray, offsets: np.ndarray, member: np.ndarray = NOT_SPACE, fold: np.ndarray = SAME_CASE) -> Runs:
    """The maximal runs of ``member`` bytes in each row, hashed after ``fold``."""
    inside = member[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    edge = offsets[:-1][filled]
    first[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    last[edge] = inside[edge]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        origin = starts[k]
        stop = max(k + 1, int(np.searchsorted(ends, origin + _BLOCK, "right")))
        block = data[origin : ends[stop - 1]]
        up, down = _Powers.to(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((fold[block].astype(np.uint64) + np.uint64(1)) * up[: len(block)], out=sums[1:])
        s, e = starts[k:stop] - origin, ends[k:stop] - origin
        hashes[k:stop] = mix((sums[e] - sums[s]) * down[s])
        k = stop
    return Runs(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Runs, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows, and the position of each window's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words.hashes[:n].copy()
    for j in range(1, size):
        h *= np.uint64(0x9DDFEA08EB382D69)
        h += words.hashes[j : n + j]
    room = np.repeat(words.rows[1:], np.diff(words.rows))[:n] - np.arange(n)
    at = np.flatnonzero(room >= size)
    return mix(h[at]), at


def repeated(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its row holds it more than once, and whether it isn't the row's first."""
    salted = mix(keys + row.astype(np.uint64) * _ROW_SALT)
    order = np.argsort(salted, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = salted[order][1:] == salted[order][:-1]
    again, more = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order] = same[:-1]
    more[order] = same[:-1] | same[1:]
    return more, again


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive ``bounds``."""
    sums = np.zeros(len(flags) + 1, np.float64 if flags.dtype.kind == "f" else np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of about ``size`` bytes of text, at least one row each."""
    for batch in batches:
        _, at = utf8(batch.column(column))
        k = 0
        while k < len(batch):
            stop = min(k + PIECE_ROWS, max(k + 1, int(np.searchsorted(at, at[k] + size, "right")) - 1))
            yield batch.slice(k, stop - k)
            k = stop


def map_texts(docs: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, size: int = PIECE_BYTES) -> DataFrame:
    """Apply ``fn`` to the rows of ``docs`` (with a ``text`` column) in pieces of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=size):
            yield fn(piece)

    return docs.mapInArrow(run, schema)


def add_columns(docs: DataFrame, fn: Callable[[pa.RecordBatch], dict[str, np.ndarray]], added: str, keep: list[str] | None = None, size: int = PIECE_BYTES) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the columns that ``fn`` computes from the texts.

    ``added`` declares them; a column of ``docs`` with such a name is replaced.
    """
    new = [x.split()[0] for x in added.split(",")]
    old = [c for c in (docs.columns if keep is None else keep) if c not in new]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*old).schema), added])

    def run(piece: pa.RecordBatch) -> pa.RecordBatch:
        values = fn(piece)
        return pa.RecordBatch.from_arrays([*(piece.column(c) for c in old), *(pa.array(values[c]) for c in new)], [*old, *new])

    return map_texts(docs.select(*dict.fromkeys([*old, "text"])), run, schema, size)


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with one value of ``key``, from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = np.asarray(batch.column(key))
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(batch)]
        if held and np.asarray(held[-1].column(key))[-1] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            held.append(batch.slice(a, b - a))
            if b < len(batch):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
