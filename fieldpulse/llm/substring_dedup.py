"""Find passages that documents share, and mark all but the first for removal.

Paragraphs are lines of at least ``LEAST_WORDS`` words. Their sets of five-word
shingles get MinHash keys, with bands tuned to miss one in a thousand pairs at a
Jaccard similarity of 0.8. Paragraphs that collide are joined to the first one of
their band, the joined ones are brought together, and their exact similarities
decide which form a group.

A passage may also stand inside a longer paragraph. So each text is also read
through a sliding paragraph of ``WINDOW`` shingles: its minimal shingle stays the
same wherever the passage stands, and the 25 words from there on, or up to there,
form the band. Passages of 45 words and more always share one, and equal bands are
equal words, which leaves nothing to verify.

Of a group the passages in the document with the smallest id stay.

Defined cases: null and empty texts have no passages; very long texts are read
whole; a passage that only repeats within one document isn't reported, nor are
rows that repeat a doc_id; documents without an id are left out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.llm import id_filter
from fieldpulse.llm import jaccard_join as J
from fieldpulse.llm import text as T
from fieldpulse.llm.components import connected_components
from fieldpulse.sources.tables import shared_dir

SHINGLE, PERCENT = 5, 80
LEAST_WORDS = 25
WINDOW = 40  # shingles
MISSED = 1e-3
FREQUENT = 10_000  # bands at most that are joined without a shuffle


def _sliding(values: np.ndarray, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``WINDOW`` consecutive values, by doubling the width."""
    width = 1
    while 2 * width <= WINDOW:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[: len(values) - (WINDOW - width)], values[WINDOW - width :]) if WINDOW > width else values


def _anchors(shingles: np.ndarray) -> np.ndarray:
    """Positions that are the minimum of some window."""
    if len(shingles) < WINDOW:
        return np.zeros(0, np.int64)
    low = np.pad(_sliding(shingles, np.minimum), WINDOW - 1)
    return np.flatnonzero(_sliding(low, np.maximum) == shingles)


def _written(table: DataFrame) -> DataFrame:
    """``table``, written to the shared folder and read again: a checkpoint at a quarter of the size."""
    path = f"{shared_dir(table.sparkSession)}/passages-{uuid.uuid4()}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def shared_bands(docs: DataFrame) -> DataFrame:
    """25 words of any place that several documents share: doc_id, start, end (in words), keep_id."""

    def find(piece: pa.RecordBatch) -> pa.RecordBatch:
        words = T.runs(*T.utf8(piece.column("text")), fold=T.LOWER_CASE)
        shingles, at = T.shingles(words, SHINGLE)
        anchor = at[_anchors(shingles)]
        bands, first = T.shingles(words, LEAST_WORDS)
        start = np.unique(np.concatenate([anchor, anchor + SHINGLE - LEAST_WORDS]))
        place = np.searchsorted(first, start)
        place = place[(place < len(first)) & (first[np.minimum(place, len(first) - 1)] == start)] if len(first) else place[:0]
        row = np.searchsorted(words.rows, first[place], "right") - 1
        columns = [pa.array(bands[place].view(np.int64)), piece.column("doc_id").take(pa.array(row)), pa.array((first[place] - words.rows[row]).astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["band", "doc_id", "start"])

    rows = T.map_texts(docs.select("doc_id", "text").where("doc_id is not null"), find, "band long, doc_id long, start int")
    shared = _written(
        rows.groupBy("band")
        .agg(F.min("doc_id").alias("keep_id"), F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("n"))
        .where("keep_id < last_id")
        .select("band", "keep_id", "n")
    )
    # No more than FREQUENT bands can hold this share of all places, so they can go to the rows.
    often = F.col("n") > (shared.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    frequent = F.broadcast(shared.where(often).drop("n"))
    rest = rows.join(frequent.select("band"), "band", "left_anti").join(shared.where(~often).drop("n"), "band")
    return rows.join(frequent, "band").unionByName(rest).select("doc_id", "start", (F.col("start") + LEAST_WORDS).alias("end"), "keep_id")


def _lines(piece: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    """All lines of the texts, and the row of each."""
    split = [(x or "").split("\n") for x in piece.column("text").to_pylist()]
    return [line for lines in split for line in lines], np.repeat(np.arange(len(split)), [len(x) for x in split])


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, start and end (in words), set_id, and MinHash keys where a task meets a set first."""
    n_keys = J.keys_needed(PERCENT / 100, MISSED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for piece in T.pieces(batches):
            lines, row = _lines(piece)
            words = T.runs(*T.utf8(pa.array(lines, pa.string())), fold=T.LOWER_CASE)
            counts = np.diff(words.rows)
            long = np.flatnonzero(counts >= LEAST_WORDS)
            if not len(long):
                continue
            of_text = np.searchsorted(row, row[long])  # the first line of the same text
            flat, bounds = J.sets_of(words, SHINGLE)
            ids, sizes = J.set_ids(flat, bounds), np.diff(bounds)
            fresh = np.zeros(len(lines), bool)
            fresh[[k for k, x in zip(long.tolist(), ids[long].tolist(), strict=True) if x not in seen and not seen.add(x)]] = True
            keys: list[np.ndarray | None] = [None] * len(lines)
            if fresh.any():
                own = J.tile_keys(flat[np.repeat(fresh, sizes)], np.concatenate([[0], np.cumsum(sizes[fresh])]), n_keys)
                for k, key in zip(np.flatnonzero(fresh).tolist(), own, strict=True):
                    keys[k] = key
            start = words.rows[long] - words.rows[of_text]
            columns = [
                piece.column("doc_id").take(pa.array(row[long])), pa.array(start.astype(np.int32)),
                pa.array((start + counts[long]).astype(np.int32)), pa.array(ids[long]), pa.array([keys[k] for k in long.tolist()], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end", "set_id", "keys"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, "doc_id long, start int, end int, set_id long, keys array<long>")


def _texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """One paragraph for each set of ``members`` (root, set_id): (root, set_id, text).

    Tasks cut them out of the texts first, so that no whole document is shuffled.
    """
    wanted = id_filter.bitmap_of(members.select("set_id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for piece in T.pieces(batches):
            lines, _ = _lines(piece)
            lines = pa.array(lines, pa.string())
            long = np.flatnonzero(np.diff(T.runs(*T.utf8(lines)).rows) >= LEAST_WORDS)
            lines = lines.take(pa.array(long))
            ids = J.set_ids(*J.shingle_sets(lines, SHINGLE))
            taken = [bool(ok) and x not in seen and not seen.add(x) for x, ok in zip(ids.tolist(), id_filter.may_hold(wanted, ids), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(ids), lines], ["set_id", "text"]).filter(pa.array(taken, pa.bool_()))

    found = docs.select("text").where("text is not null").mapInArrow(cut, "set_id long, text string")
    return found.join(members.select("root", "set_id"), "set_id").select("root", "set_id", "text").dropDuplicates(["set_id"])


def similar_paragraphs(docs: DataFrame) -> DataFrame:
    """Paragraphs that several documents share, exactly or nearly: doc_id, start, end, keep_id."""
    described = _written(paragraphs(docs))
    sets = described.where("keys is not null").dropDuplicates(["set_id"]).select("set_id", "keys")
    banded = sets.select("set_id", F.explode("keys").alias("band"))
    firsts = banded.groupBy("band").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).where("b < last").drop("last")
    clusters = connected_components(banded.join(firsts, "band").select(F.col("set_id").alias("a"), "b"))
    groups = J.exact_groups(clusters.withColumnRenamed("node", "set_id"), lambda some: _texts(docs, some), SHINGLE, PERCENT)
    each = described.groupBy("set_id").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
    named = each.join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")).checkpoint()
    shared = named.groupBy("root").agg(F.min("lo").alias("keep_id"), F.max("hi").alias("last_id")).where("keep_id < last_id")
    return described.join(named.join(shared, "root").select("set_id", "keep_id"), "set_id").select("doc_id", "start", "end", "keep_id")


def shared_passages(docs: DataFrame) -> DataFrame:
    """One row per passage that a document shares: doc_id, start_word, end_word, keep_id, removed.

    Finds that overlap or touch are one passage, but those with a copy in an earlier
    document, which go, are merged apart from those that the document keeps. So all
    that goes has a copy that stays. ``keep_id`` is the smallest id that has any of it.
    """
    in_text = Window.partitionBy("doc_id", "removed").orderBy("start", "end")
    before = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        shared_bands(docs)
        .union(similar_paragraphs(docs))
        .groupBy("doc_id", "start", "end")
        .agg(F.min("keep_id").alias("keep_id"))
        .withColumn("removed", F.col("keep_id") < F.col("doc_id"))
        .withColumn("opens", F.when(F.col("start") <= before, 0).otherwise(1))
        .withColumn("passage", F.sum("opens").over(in_text))
        .groupBy("doc_id", "removed", "passage")
        .agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("keep_id").alias("keep_id"))
    )
    return _without_removed(merged)


def _without_removed(passages: DataFrame) -> DataFrame:
    """``passages``, with those that stay cut down to the words that no removed one covers."""
    edges = F.explode(F.array(F.struct(F.col("start_word").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end_word").alias("at"), F.lit(-1).alias("step"))))
    along = Window.partitionBy("doc_id").orderBy("at")
    inside = lambda kind: F.sum(F.when(kind, F.col("step")).otherwise(0)).over(along)
    goes = F.col("removed") & (F.col("step") == 1)
    return (
        passages.select("doc_id", "end_word", "keep_id", "removed", edges.alias("edge"))
        .select("doc_id", "end_word", "keep_id", "removed", "edge.*")
        .withColumn("next", F.lead("at").over(along))
        .withColumn("stays", (inside(F.col("removed")) == 0) & (inside(~F.col("removed")) > 0) & (F.col("at") < F.col("next")))
        .where(goes | F.col("stays"))
        .select(
            "doc_id", F.col("at").alias("start_word"), F.when(goes, F.col("end_word")).otherwise(F.col("next")).alias("end_word"),
            F.when(goes, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"), goes.alias("removed"),
        )
    )
