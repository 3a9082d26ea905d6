"""A manifest that proves, row by row, that a dataset is unchanged.

Every row is a leaf with a digest. The leaves of a group stand in order, every
``fanout`` consecutive ones are hashed together, and so on until one digest is left,
the group's subroot; the subroots are hashed together in the same way to the root of
the dataset. A row's proof lists the siblings on its way up, so whoever holds the root
can check a single row without the others.

Positions come from a range partitioning by group and order, with the counts of its
partitions added up, so no task ever sorts a whole group. Blocks of at most
``BLOCK_LEAVES`` consecutive nodes then climb several levels at once, all in windows
that share one shuffle: on each level the first row of every node holds its digest,
``lag`` and ``lead`` at fixed offsets fetch the siblings, and first children hash the
parents. The next stage works on one row per block, so a group of any size takes a few
stages.

Defined cases: null groups form a group, which comes first; rows of a group with equal
order values stand by digest; equal rows are leaves of their own; a group of one leaf
has that leaf as subroot; an empty table has an empty manifest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 2
BLOCK_LEAVES = 256

STEPS = "array<struct<left:string,right:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns' texts, each after its length in bytes; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof one after another, from the leaf's level up, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _positions(leaves: DataFrame) -> DataFrame:
    """``leaves`` (grp, ordinal, digest, ...) with their ``position`` in the group and its size, ``width``."""
    tasks = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["grp", "ordinal", "digest", "serial"]  # the serial spreads equal rows
    once = leaves.withColumn("serial", F.monotonically_increasing_id()).checkpoint()
    dealt = once.repartitionByRange(tasks, *order).sortWithinPartitions(*order).drop("ordinal", "serial")
    dealt = dealt.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()).checkpoint()
    runs = dealt.groupBy("grp", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    of_group = Window.partitionBy("grp")
    before = F.coalesce(F.sum("n").over(of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("grp", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(of_group).alias("width"))
    return dealt.join(runs, ["grp", "part"]).withColumn("position", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _levels(fanout: int) -> int:
    """Levels that a block of ``BLOCK_LEAVES`` rows can climb, one at least."""
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_LEAVES:
        levels += 1
    return levels


def _climb(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` (grp, position, width, digest, ...) with the ``steps`` to the top of their ``block``.

    The first row of a block has the digest of that ``top``, the others null.
    """
    levels = _levels(fanout)
    position, width = F.col("position"), F.col("width")
    rows = nodes.withColumn("block", F.floor(position / fanout**levels)).withColumn("d0", F.col("digest"))
    along = Window.partitionBy("grp", "block").orderBy("position")
    for level in range(levels):
        stride = fanout**level
        digest, number, count = F.col(f"d{level}"), F.floor(position / stride), F.ceil(width / stride)
        slot = number % fanout
        run = F.least(F.lit(fanout), count - (number - slot))
        left = [F.when(slot >= k, F.lag(digest, k * stride).over(along)).otherwise("") for k in range(fanout - 1, 0, -1)]
        right = [F.when(slot + k < run, F.lead(digest, k * stride).over(along)).otherwise("") for k in range(1, fanout)]
        step = F.struct(F.concat(*left).alias("left"), F.concat(*right).alias("right"))
        rows = rows.withColumn(f"s{level}", F.when((position % stride == 0) & (count > 1), step))
        parent = F.when(count > 1, F.sha2(F.concat(digest, F.col(f"s{level}.right")), 256)).otherwise(digest)
        rows = rows.withColumn(f"d{level + 1}", F.when(position % (stride * fanout) == 0, parent))
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = F.array(*[F.last(f"s{level}", ignorenulls=True).over(so_far) for level in range(levels)])
    return rows.select(*nodes.columns, "block", F.array_compact(steps).alias("steps"), F.col(f"d{levels}").alias("top"))


def _climb_to_top(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The stages from ``nodes`` up, and the top of each group: (grp, position, digest), position 0."""
    stages, per_block = [], fanout ** _levels(fanout)
    while True:
        stages.append(_climb(nodes, fanout))
        width = F.ceil(F.col("width") / per_block).alias("width")
        nodes = stages[-1].where("top is not null").select("grp", F.col("block").alias("position"), width, F.col("top").alias("digest")).checkpoint()
        if nodes.where("width > 1").isEmpty():
            return stages, nodes.drop("width")


def _descend(above: DataFrame, below: DataFrame) -> DataFrame:
    """The rows of ``below``, with the steps and further columns of their block's node in ``above``."""
    added = [c for c in above.columns if c not in below.columns]
    upper = above.select("grp", F.col("position").alias("block"), F.col("steps").alias("upper_steps"), *added)
    kept = [c for c in below.columns if c not in ("block", "steps", "top")]
    return below.join(upper, ["grp", "block"]).select(*kept, F.concat("steps", "upper_steps").alias("steps"), *added)


def manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """``leaves`` with ``proof`` (the siblings on each level), ``subroot`` and ``root``.

    ``leaf`` names the column of digests (see ``row_digest``), ``group`` and ``order``
    those that place a leaf. Columns with the names of the added ones are replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in leaves.columns if c not in ("proof", "subroot", "root")]).alias("row")
    # A struct is never null itself, so null groups join like others.
    placed = leaves.select(F.struct(F.col(group)).alias("grp"), F.col(order).alias("ordinal"), F.col(leaf).alias("digest"), row)
    stages, tops = _climb_to_top(_positions(placed), fanout)
    subroots = tops.select(F.lit(0).alias("grp"), F.col("grp").alias("ordinal"), "digest", F.col("grp").alias("of"))
    last_stages, last = _climb_to_top(_positions(subroots), fanout)
    above = last.select("grp", "position", F.array().cast(STEPS).alias("steps"), F.col("digest").alias("root"))
    roots = reduce(_descend, reversed(last_stages), above)
    above = roots.select(F.col("of").alias("grp"), F.lit(0).cast("long").alias("position"), "steps", F.col("digest").alias("subroot"), "root")
    return reduce(_descend, reversed(stages), above).select("row.*", F.col("steps").alias("proof"), "subroot", "root")
