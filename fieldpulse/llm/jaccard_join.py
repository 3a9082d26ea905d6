"""Link documents whose sets of word shingles overlap, and find the linked groups.

Two documents link when the Jaccard similarity of their sets reaches a threshold.
All sets that are equal are handled as one. Sets come together in tiles, and a
tile only compares sets of similar size. First their bitmaps are compared: a bit
that one has and the other lacks is a shingle that isn't shared, which bounds the
overlap from above. What passes is grouped, and in each group the sorted shingle
arrays are intersected exactly, so that no link rests on an estimate.

Size alone would put a fixed share of all pairs into a tile. So a tile also takes
one of several keys, each made of three minimal hashes of a set; there are so many
that fewer than one in a million pairs at the threshold have none in common, and
far fewer above it.

Only groups are asked for, so a tile or group is searched from one set to those
it links with, and from these to the rest: a group of many near copies takes
about one comparison for each, not one for each pair.

No task holds more than two blocks of ``BLOCK_SETS`` sets of one group. The sets of
a larger group are first compared with one of them, each row by itself. Those that
link with it need no more comparisons among themselves; the others are the queries
that meet all sets of the group, block by block.

Defined cases: documents without words have no shingles and link with nothing;
with fewer words than a shingle has, all of them are the only one; repeated rows
are copies; null ids come last, so they name a group only where all are null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm import text as T
from fieldpulse.llm.components import connected_components

HASHES_PER_KEY = 3
MISSED = 1e-6  # share of the pairs at the threshold that no tile may bring together
BITS = 2048
BLOCK_SETS = 4096


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts in one array, and the bounds of each text's."""
    return sets_of(T.runs(*T.utf8(texts), fold=T.LOWER_CASE), size)


def sets_of(words: T.Runs, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for texts that are split already."""
    hashes, at = T.shingles(words, size)
    starts = np.searchsorted(at, words.rows)
    found = []
    for k, n in enumerate(np.diff(words.rows).tolist()):
        if n >= size:
            found.append(np.unique(hashes[starts[k] : starts[k + 1]]))
        elif n:
            few = T.Runs(words.hashes[words.rows[k] : words.rows[k + 1]], words.starts, words.ends, np.array([0, n]))
            found.append(T.mix(T.shingles(few, n)[0] + np.uint64(n)))
        else:
            found.append(np.zeros(0, np.uint64))
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
    return np.concatenate([np.zeros(0, np.uint64), *found]), bounds


def set_ids(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set as a whole."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(T.mix(flat ^ np.uint64(0x5851F42D4C957F2D)))])
    return T.mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _bitmaps(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    n = len(bounds) - 1
    bits = np.zeros(n * BITS, bool)
    bits[np.repeat(np.arange(n) * BITS, np.diff(bounds)) + (flat >> np.uint64(64 - 11)).astype(np.int64)] = True
    return np.packbits(bits.reshape(n, BITS), axis=1)


def tile_keys(flat: np.ndarray, bounds: np.ndarray, n_keys: int) -> np.ndarray:
    """For each set, which must not be empty, its keys."""
    draw = np.random.default_rng(11).integers(1 << 62, size=(n_keys, HASHES_PER_KEY), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.empty((len(bounds) - 1, n_keys), np.uint64)
    scratch = np.empty_like(flat)
    for k in range(n_keys):
        key = np.full(len(keys), k, np.uint64)
        for factor in draw[k]:
            np.multiply(flat, factor, out=scratch)
            key = T.mix(key + np.minimum.reduceat(scratch, bounds[:-1]))
        keys[:, k] = key
    return keys.view(np.int64)


def keys_needed(threshold: float, missed: float) -> int:
    """Keys by which all but a share ``missed`` of the pairs at the threshold meet."""
    return math.ceil(math.log(missed) / math.log(1 - threshold**HASHES_PER_KEY))


def describe_sets(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """Per document: doc_id, text_hash, n_shingles, set_id, and tile keys and bitmap where a task meets a set first."""
    n_keys = keys_needed(threshold, MISSED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for piece in T.pieces(batches):
            flat, bounds = shingle_sets(piece.column("text"), size)
            ids, counts = set_ids(flat, bounds), np.diff(bounds)
            fresh = np.array([n > 0 and x not in seen and not seen.add(x) for x, n in zip(ids.tolist(), counts.tolist(), strict=True)], bool)
            keys: list[np.ndarray | None] = [None] * len(ids)
            maps: list[bytes | None] = [None] * len(ids)
            if fresh.any():
                own = flat[np.repeat(fresh, counts)]
                ends = np.concatenate([[0], np.cumsum(counts[fresh])])
                for k, key, bits in zip(np.flatnonzero(fresh).tolist(), tile_keys(own, ends, n_keys), _bitmaps(own, ends), strict=True):
                    keys[k], maps[k] = key, bits.tobytes()
            columns = [piece.column("doc_id"), piece.column("text_hash"), pa.array(counts), pa.array(ids), pa.array(keys, pa.list_(pa.int64())), pa.array(maps, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "set_id", "keys", "bitmap"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, "doc_id long, text_hash long, n_shingles long, set_id long, keys array<long>, bitmap binary")


def _may_link(sizes: np.ndarray, bits: np.ndarray, one: int, rest: np.ndarray, percent: int) -> np.ndarray:
    """Those of ``rest`` whose sizes and bitmaps allow them to link with ``one``."""
    n, m = sizes[one], sizes[rest]
    rest = rest[100 * np.minimum(n, m) >= percent * np.maximum(n, m)]
    m = sizes[rest]
    mine, theirs = bits[one], bits[rest]
    most = np.minimum(n - np.bitwise_count(mine & ~theirs).sum(1, dtype=np.int64), m - np.bitwise_count(theirs & ~mine).sum(1, dtype=np.int64))
    return rest[(100 + percent) * most >= percent * (n + m)]


def _search(n: int, links: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` sets the first of its group; ``links(one, rest)`` gives those linked with one."""
    root, rest = np.arange(n), np.arange(n)
    while len(rest):
        first, rest = rest[0], rest[1:]
        waiting = [first]
        while waiting and len(rest):
            found = links(waiting.pop(), rest)
            root[found] = first
            waiting.extend(found.tolist())
            rest = rest[~np.isin(rest, found, assume_unique=True)]
    return root


def _bits_of(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("bitmap").to_pylist()), np.uint64).reshape(len(table), BITS // 64)


def _possible_links(sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Links (a, b) between sets that bitmaps can't tell apart, as a star for each group in a tile.

    A tile of more than ``block`` sets is one group, which is left to the exact comparison.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in T.groups(batches, "tile"):
            ids, centre = np.asarray(tile.column("set_id")), tile.column("centre")[0].as_py()
            if centre is not None:
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.full_like(ids, centre))], ["a", "b"])
            elif len(tile) > 1:
                sizes, bits = np.asarray(tile.column("n_shingles")), _bits_of(tile)
                root = _search(len(tile), lambda one, rest, s=sizes, b=bits: _may_link(s, b, one, rest, percent))
                linked = root != np.arange(len(root))
                if linked.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    tiles = sets.select("set_id", F.explode("keys").alias("key"))
    large = F.col("n") > block
    shared = (
        tiles.groupBy("key")
        .agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi"), F.count(F.lit(1)).alias("n"))
        .where("lo < hi")
        .select("key", F.when(large, F.col("lo")).alias("centre"), F.when(large, F.ceil(F.col("n") / block)).alias("parts"))
    )
    tile = F.when(F.col("parts").isNull(), F.col("key")).otherwise(F.xxhash64("key", F.pmod("set_id", "parts")))
    rows = tiles.join(shared, "key").select("set_id", "centre", tile.alias("tile")).join(sets.select("set_id", "n_shingles", "bitmap"), "set_id")
    return rows.repartition(F.col("tile")).sortWithinPartitions("tile", "set_id").mapInArrow(compare, "a long, b long").distinct()


def _intersections(mine: np.ndarray, theirs: list[np.ndarray]) -> np.ndarray:
    """How many values of one sorted set each of the others, none of them empty, has too."""
    flat = np.concatenate(theirs)
    common = mine[np.minimum(np.searchsorted(mine, flat), len(mine) - 1)] == flat
    sizes = np.array([len(x) for x in theirs])
    return np.add.reduceat(common, np.cumsum(sizes) - sizes, dtype=np.int64)


def _compare_all(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """From rows (root, set_id, text), each set with the first of those with the same root that it is linked to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cluster in T.groups(batches, "root"):
            flats, all_sizes, all_bits = [], [], []
            for piece in T.pieces(cluster.select(["text"]).to_batches()):
                flat, bounds = shingle_sets(piece.column("text"), size)
                flats += np.split(flat, bounds[1:-1])
                all_sizes.append(np.diff(bounds))
                all_bits.append(_bitmaps(flat, bounds).view(np.uint64))
            sizes, bits, ids = np.concatenate(all_sizes), np.concatenate(all_bits), np.asarray(cluster.column("set_id"))

            def links(one: int, rest: np.ndarray, flats=flats, sizes=sizes, bits=bits) -> np.ndarray:
                rest = _may_link(sizes, bits, one, rest, percent)
                found = []
                for start in range(0, len(rest), 512):
                    some = rest[start : start + 512]
                    inner = _intersections(flats[one], [flats[k] for k in some])
                    found.append(some[100 * inner >= percent * (sizes[one] + sizes[some] - inner)])
                return np.concatenate(found) if found else rest

            root = _search(len(ids), links)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root])], ["set_id", "root"])

    return texts.repartition(F.col("root")).sortWithinPartitions("root").mapInArrow(compare, "set_id long, root long")


def _compare_with_first(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Rows (root, set_id, text, first_text) with ``near``, whether the two texts link, in place of the last."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts: dict[int, np.ndarray] = {}
        for piece in T.pieces(batches):
            flat, bounds = shingle_sets(piece.column("text"), size)
            near = np.zeros(len(piece), bool)
            for k, (root, theirs) in enumerate(zip(piece.column("root").to_pylist(), np.split(flat, bounds[1:-1]), strict=True)):
                if root not in firsts:
                    firsts = {root: shingle_sets(piece.column("first_text").slice(k, 1), size)[0]}
                if len(mine := firsts[root]) and len(theirs):
                    inner = int(_intersections(mine, [theirs])[0])
                    near[k] = 100 * inner >= percent * (len(mine) + len(theirs) - inner)
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in ("root", "set_id", "text")), pa.array(near)], ["root", "set_id", "text", "near"])

    return texts.select("root", "set_id", "text", "first_text").mapInArrow(compare, "root long, set_id long, text string, near boolean")


def _compare_in_blocks(texts: DataFrame, firsts: DataFrame, size: int, percent: int, block: int) -> DataFrame:
    """The same as ``_compare_all`` for large clusters; ``firsts`` has (root, first_text)."""
    marked = _compare_with_first(texts.join(firsts, "root", "left"), size, percent).checkpoint()
    blocks = lambda kind: F.ceil(F.count(F.when(kind, 1)) / block)
    counts = marked.groupBy("root").agg(blocks(F.col("near")).alias("p"), blocks(~F.col("near")).alias("q")).where("q > 0")
    # blocks 0 to p - 1 hold the near sets, the next q the others, which meet every block
    own = F.when(F.col("near"), F.pmod("set_id", F.greatest("p", F.lit(1)))).otherwise(F.col("p") + F.pmod("set_id", "q"))
    mates = F.sequence(F.when(F.col("near"), F.col("p")).otherwise(F.lit(0)), F.col("p") + F.col("q") - 1)
    met = (
        marked.join(counts, "root")
        .withColumn("own", own)
        .withColumn("mate", F.explode(mates))
        .select(F.xxhash64("root", F.least("own", "mate"), F.greatest("own", "mate")).alias("root"), "set_id", "text")
    )
    links = marked.where("near").select("set_id", "root").union(_compare_all(met, size, percent))
    return connected_components(links.select(F.col("set_id").alias("a"), F.col("root").alias("b"))).select(F.col("node").alias("set_id"), "root")


def exact_groups(members: DataFrame, read: Callable[[DataFrame], DataFrame], size: int, percent: int, block: int = BLOCK_SETS) -> DataFrame:
    """Of clusters (root, set_id, ...) that may link, the groups that truly do: (set_id, root).

    ``read`` turns rows of ``members`` into (root, set_id, text). Sets without a link may be missing.
    """
    large = members.groupBy("root").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block).select("root").checkpoint()
    if large.isEmpty():
        return _compare_all(read(members), size, percent)
    rest = members.join(large, "root", "left_anti")
    members = members.join(large, "root", "left_semi")
    firsts = read(members.where("set_id = root")).select("root", F.col("text").alias("first_text"))
    return _compare_all(read(rest), size, percent).union(_compare_in_blocks(read(members), firsts, size, percent, block))


def linked_groups(docs: DataFrame, size: int = 5, percent: int = 80, block: int = BLOCK_SETS) -> DataFrame:
    """Per document: doc_id, text_hash, n_shingles, and component_id, the smallest doc_id of its group.

    ``size`` is the number of words in a shingle, ``percent`` the least Jaccard similarity,
    ``block`` the number of sets that are compared in one place.
    """
    described = describe_sets(docs, size, percent / 100).checkpoint()
    sets = described.where("keys is not null").dropDuplicates(["set_id"]).checkpoint()
    clusters = connected_components(_possible_links(sets, percent, block))
    members = clusters.withColumnRenamed("node", "set_id").join(sets.select("set_id", "doc_id"), "set_id")

    def read(members: DataFrame) -> DataFrame:
        rows = docs.select("doc_id", "text").join(members, docs["doc_id"].eqNullSafe(members["doc_id"]))
        kept = T.map_texts(rows.select("root", "set_id", "text"), lambda piece: with_their_set(piece, size), "root long, set_id long, text string")
        return kept.dropDuplicates(["set_id"])

    groups = exact_groups(members, read, size, percent, block)
    firsts = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    named = firsts.join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")).checkpoint()
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("n").alias("rows")).where("rows > 1").drop("rows")
    names = named.join(lowest, "root").select("set_id", "component_id")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return described.join(names, "set_id", "left").select("doc_id", "text_hash", "n_shingles", group.alias("component_id"))


def with_their_set(piece: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """The rows of (set_id, text, ...) whose text has that set. Others stem from a doc_id that repeats."""
    return piece.filter(pa.array(set_ids(*shingle_sets(piece.column("text"), size)) == np.asarray(piece.column("set_id"))))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those that are near copies of a document with a smaller doc_id.

    Where a doc_id repeats, each of its texts is judged by itself. Of a group, all rows
    with the smallest id stay, and all rows of a group that has no ids.
    """
    copies = linked_groups(docs, size, percent).where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(copies["doc_id"]) & (F.xxhash64(docs["text"]) == copies["text_hash"])
    return docs.join(copies, same, "left_anti")
