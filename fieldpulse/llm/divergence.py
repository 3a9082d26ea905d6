"""Audit how far the sources of each language drift apart in their choice of words.

Terms are runs of letters. Each task points at the start of every term in its slice of
text and sorts these pointers by what follows them, up to the end of the term: a
multikey quicksort that takes eight bytes as one character and goes on inside runs that
are still equal. Equal runs then give, per source, how often a term occurs and in how
many documents. Only these counts leave the task.

Terms that a language has in enough documents are kept. A source's share of a term is
smoothed by one occurrence and written in billionths, and the squared difference of two
shares over the second one, summed over all kept terms, tells how far a source is from
another. All arithmetic is on whole numbers, so results don't depend on the order of
sums.

Sources are compared in blocks of terms. A block has a row of shares per source of its
language and at most some ``BLOCK_CELLS`` cells, so its size doesn't grow with the data.

Defined cases: null texts, languages and sources count as empty; very long texts are
read whole; repeated rows are documents of their own; a source without kept terms has
shares that the smoothing gives it; in a language without kept terms all differences
are 0; an empty table gives an empty audit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.llm import text as T

MIN_DOCUMENTS = 3  # of a language that have a kept term
TOP_TERMS = 200  # listed per source
SCALE = 1_000_000_000  # shares are in billionths
BLOCK_CELLS = 1 << 18
SLICE_BYTES = 1 << 23

LETTERS = T.byte_table([*range(65, 91), *range(97, 123), *range(128, 256)])


def _character(data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Eight bytes from each pointer on as one number, zero behind the end of its term."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)[np.minimum(at, len(data) - 8)]
    spare = np.clip(8 - (ends - at), 0, 8).astype(np.uint64) * np.uint64(8)
    value = np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64)
    return np.where(spare < 64, value >> np.minimum(spare, np.uint64(63)) << np.minimum(spare, np.uint64(63)), np.uint64(0))


def sort_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the terms at ``starts``, and for each place in it the number of its run of equal terms."""
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    key = _character(data, starts, ends)
    order = np.argsort(key)
    opens = np.ones(len(order), bool)
    opens[1:] = key[order][1:] != key[order][:-1]
    depth = 8
    while True:
        run = np.cumsum(opens) - 1
        size = np.bincount(run)[run] if len(run) else run
        open_places = np.flatnonzero((size > 1) & (np.maximum.reduceat(ends[order] - starts[order], np.flatnonzero(opens))[run] > depth)) if len(run) else run
        if not len(open_places):
            return order, run
        pointers, runs = order[open_places], run[open_places]
        key = _character(data, starts[pointers] + depth, ends[pointers])
        inner = np.lexsort((key, runs))
        order[open_places] = pointers[inner]
        key, runs = key[inner], runs[inner]
        opens[open_places[1:]] = (key[1:] != key[:-1]) | (runs[1:] != runs[:-1])
        depth += 8


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts between ``starts`` and ``ends``."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])).cast(pa.string())


def _count_slice(piece: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = T.utf8(piece.column("text"))
    terms = T.runs(data, offsets, LETTERS)
    data = T.LOWER_CASE[data]
    order, run = sort_pointers(data, terms.starts, terms.ends)
    lang, source = (piece.column(c).dictionary_encode() for c in ("lang", "source"))
    group = np.asarray(lang.indices).astype(np.int64) * len(source.dictionary) + np.asarray(source.indices)
    # One number per run and document; documents of a group lie side by side.
    rank = np.empty(len(group), np.int64)
    by_group = np.argsort(group, kind="stable")
    rank[by_group] = np.arange(len(group))
    pairs, times = np.unique(run * len(group) + rank[terms.row_of()[order]], return_counts=True)
    of_run, of_group = pairs // max(len(group), 1), group[by_group][pairs % max(len(group), 1)]
    first = np.flatnonzero(np.append(True, (of_run[1:] != of_run[:-1]) | (of_group[1:] != of_group[:-1]))[: len(pairs)])
    run_start = order[np.flatnonzero(np.append(True, run[1:] != run[:-1])[: len(run)])]
    texts = _strings(data, terms.starts[run_start], terms.ends[run_start])
    count = lambda values: pa.array(np.add.reduceat(values, first) if len(first) else values, pa.int64())
    columns = [
        lang.dictionary.take(pa.array(of_group[first] // len(source.dictionary))),
        source.dictionary.take(pa.array(of_group[first] % len(source.dictionary))),
        texts.take(pa.array(of_run[first])),
        count(times),
        count(np.ones(len(pairs), np.int64)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term per language and source: (lang, source, term, n, docs)."""
    rows = T.map_texts(_named(docs, "text"), _count_slice, "lang string, source string, term string, n long, docs long", SLICE_BYTES)
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _named(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), *more)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), exact for any count."""
    over = F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)")
    scaled = (count + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, over)


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare(table: pa.Table) -> pa.Table:
    """The differences between all sources of a block, summed over its terms."""
    source, share = table.column("source").combine_chunks(), np.asarray(table.column("share"))
    bare = np.asarray(table.column("term").is_null())
    names = source.filter(pa.array(bare))
    row = np.asarray(pc.index_in(source, names))
    term = table.column("term").combine_chunks().dictionary_encode()
    shares = np.repeat(share[bare][:, None], len(term.dictionary), 1)
    shares[row[~bare], np.asarray(term.indices.fill_null(0))[~bare]] = share[~bare]
    sums = np.stack([((own - shares) ** 2 // shares).sum(1) for own in shares])
    here, there = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.array([table.column("lang")[0].as_py()] * len(here), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(here)), "item": names.take(pa.array(there)), "value": pa.array(sums[here, there], pa.int64())})


def _source_differences(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source and other source of its language, the ``value`` of their difference."""
    block = lambda: F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block")
    bare = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), F.col("unseen").alias("share"))
    blocks = bare.union(kept.select("lang", block(), "source", "term", "share"))
    return blocks.groupBy("lang", "block").applyInArrow(_compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of ``docs`` differs from others, and by which terms.

    Rows of (lang, source, part, item, value, rank). In part ``pair`` the item is another
    source of the language; in part ``term`` it is a term that the source uses more than
    its language does, with the ``top_terms`` strongest ones listed.
    """
    of_term = Window.partitionBy("lang", "term")
    kept = (
        term_counts(docs)
        .select("lang", "source", "term", "n", F.sum("docs").over(of_term).alias("docs"), F.sum("n").over(of_term).alias("lang_n"), F.row_number().over(of_term.orderBy("source")).alias("k"))
        .where(F.col("docs") >= min_documents)
        .select("lang", "source", "term", "n", "lang_n", (F.col("k") == 1).cast("long").alias("is_first"))
        .checkpoint()
    )
    seen = _named(docs).distinct().withColumn("n", F.lit(0)).withColumn("is_first", F.lit(0)).union(kept.select("lang", "source", "n", "is_first"))
    of_lang = Window.partitionBy("lang")
    sources = (
        seen.groupBy("lang", "source")
        .agg(F.sum("n").alias("total"), F.sum("is_first").alias("firsts"))
        .select("lang", "source", "total", F.sum("total").over(of_lang).alias("lang_total"), F.sum("firsts").over(of_lang).alias("terms"), F.count(F.lit(1)).over(of_lang).alias("n_sources"))
        .withColumn("unseen", _share(F.lit(0), F.col("total"), F.col("terms")))
        .withColumn("blocks", F.greatest(F.ceil(F.col("terms") * F.col("n_sources") / BLOCK_CELLS), F.lit(1)))
        .checkpoint()
    )
    shares = kept.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    usual = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = shares.withColumn("usual", usual).where("share > usual").select("lang", "source", F.col("term").alias("item"), _difference(F.col("share"), F.col("usual")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = _source_differences(shares, sources).withColumns({"part": F.lit("pair"), "rank": rank})
    return pairs.select(columns).union(terms.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top_terms).select(columns))
