"""Quality rules: keep documents that read like trusted text.

Two multinomials over hashed n-grams of characters are counted, one on trusted
documents and one on the whole raw corpus. A document's weight is the mean log
ratio of the two over its n-grams, so length doesn't matter, and a fixed
threshold decides; nothing is drawn at random. Plain rules on words, symbols,
repeated lines and repeated passages come first.

The corpus is read twice: once for the counts, of which each task sends one row
per bucket, and once for the decision, which moves no rows.

Defined cases: a null or empty text has no words and fails the rules; very long
texts are read whole; repeated rows are judged alike; without trusted documents
the ratio is 0 everywhere, and only the rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm import text as T

BUCKET_BITS = 16
SHRINK = 5.0  # added to both counts of a bucket, so that rare ones tell little
MIN_WEIGHT = -0.4  # mean log ratio a kept document reaches; trusted text lies near 0, junk well below -1
MIN_WORDS, REPEAT_WINDOW, MAX_REPEATED_PERCENT = 20, 8, 30

SYMBOLS = T.byte_table(b"#*$%&|<>")


def _buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes from each position on."""
    if len(data) < 3:
        return np.zeros(0, np.uint32)
    grams = data[:-2].astype(np.uint32)
    grams |= data[1:-1].astype(np.uint32) << np.uint32(8)
    grams |= data[2:].astype(np.uint32) << np.uint32(16)
    grams *= np.uint32(0x9E3779B1)
    return grams >> np.uint32(32 - BUCKET_BITS)


def _inner(offsets: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each row, the first n-gram and the end of those that lie in it whole."""
    return np.minimum(offsets[:-1], total), np.minimum(np.maximum(offsets[1:] - 2, offsets[:-1]), total)


def ngram_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each n-gram bucket in all texts: (bucket, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for piece in T.pieces(batches):
            data, offsets = T.utf8(piece.column("text"))
            grams = _buckets(data)
            start, end = _inner(offsets, len(grams))
            edges = np.zeros(len(grams) + 1, np.int8)
            np.add.at(edges, start, 1)
            np.add.at(edges, end, -1)
            total += np.bincount(grams[np.cumsum(edges[:-1]) > 0], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["bucket", "n"])

    return docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def fit_ratios(trusted: DataFrame, raw: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw probability for every bucket (a table of fixed size)."""
    counts = ngram_counts(trusted).withColumn("of", F.lit(0)).unionByName(ngram_counts(raw).withColumn("of", F.lit(1))).toPandas()
    n = np.zeros((2, 1 << BUCKET_BITS))
    n[counts["of"], counts["bucket"]] = counts["n"]
    if not n.sum(1).all():
        return np.zeros(1 << BUCKET_BITS, np.float32)
    expected = n[1] * (n[0].sum() / n[1].sum())
    return np.log((n[0] + SHRINK) / (expected + SHRINK)).astype(np.float32)


def judge(docs: DataFrame, ratios: np.ndarray, min_weight: float = MIN_WEIGHT, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the statistics of the rules, ``weight``, ``base_failed`` and ``kept``.

    ``word_chars`` counts code points in words, ``n_dup_lines`` lines with a word
    that equal an earlier line, and ``n_repeat_words`` words in windows of eight
    that the text has more than once.
    """

    def measure(piece: pa.RecordBatch) -> dict[str, np.ndarray]:
        data, offsets = T.utf8(piece.column("text"))
        words = T.runs(data, offsets)
        n_words = np.diff(words.rows)
        inside = T.NOT_SPACE[data]
        lines = T.runs(data, offsets, T.NOT_NEWLINE)
        filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
        _, again = T.repeated(lines.hashes, lines.row_of())
        windows, at = T.shingles(words, REPEAT_WINDOW)
        twice, _ = T.repeated(windows, words.row_of()[at])
        cover = np.zeros(len(words.hashes) + 1, np.int32)
        cover[at[twice]] += 1
        np.subtract.at(cover, at[twice] + REPEAT_WINDOW, 1)
        covered = np.cumsum(cover[:-1]) > 0
        grams = _buckets(data)
        start, end = _inner(offsets, len(grams))
        sums = np.concatenate([[0.0], np.cumsum(ratios[grams], dtype=np.float64)])
        return {
            "n_words": n_words,
            "word_chars": T.per_row(inside & ((data & 0xC0) != 0x80), offsets),
            "n_symbols": T.per_row(SYMBOLS[data], offsets),
            "n_dup_lines": T.per_row(again & filled, lines.rows),
            "n_repeat_words": T.per_row(covered, words.rows),
            "weight": (sums[end] - sums[start]) / np.maximum(end - start, 1),
        }

    added = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, weight double"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        T.add_columns(docs, measure, added, keep)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("weight") >= min_weight))
    )
