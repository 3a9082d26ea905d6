"""Mix the sources of a corpus to target weights, in equal blocks of words.

Every source gets a share of the mix by its weight, but at most ``max_repeats``
times its own words; what it can't use goes to the others by weight. The mix is
counted in blocks of a few words, and Sainte-Lague apportionment hands them out:
the next block always goes to the highest quotient ``weight / (2 * seats + 1)``.
The same rule splits the quota of a source over its shards. The documents of a
shard stand in a seeded order; the quota takes all of them as often as it can,
and then blocks from the front. So documents are taken whole, but for one that
is cut in each shard.

Quotas come from one small table of words per source and bucket of documents.
A source has shards by its share of all words, and the last step, the only one that
moves documents, deals each source over thousands of buckets. So one with a third of
the corpus is no single task's work.

Defined cases: null and blank texts have size 0 and are never taken; a null
source is a source of its own; rows that repeat a doc_id count separately; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE, WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 8
ADDED = ("size", "source_size", "target", "copies", "part", "taken")
OWN = "_own_"  # before the names of a table's own columns while a mix is planned, so that they can't clash
SHARDS = 4096  # for all sources together, by their size
SHARD_WORDS = 4096  # a source has no more shards than this allows


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    # regexp_count would list all words first; here each one becomes a letter, with the space before it
    letters = F.regexp_replace(F.concat(text, F.lit(" x")), f"{SPACE}*{WORD}", "x")
    return F.coalesce(F.length(letters) - 1, F.lit(0)).cast("long")


def apportion(claims: DataFrame, within: Sequence[str], name: str, weight: str, seats: str) -> DataFrame:
    """Column ``quota``: Sainte-Lague seats of each row among the rows equal in ``within``.

    ``name`` identifies a row there and settles ties. With n rows, a divisor that
    aims n / 2 seats too low gives seats that are all sure, and one that aims as
    much too high gives all that may be; only the quotients between are ranked.
    """
    group = Window.partitionBy(*within)
    exact = lambda aim: F.greatest(F.lit(0), F.floor(F.col(weight) * (F.col(seats) + aim) / F.col("_all") + 0.5))
    ranked = (
        claims.withColumn("_all", F.nullif(F.sum(weight).over(group), F.lit(0)))
        .withColumn("_half", F.count(F.lit(1)).over(group) / 2)
        .withColumn("_sure", F.coalesce(exact(-F.col("_half")), F.lit(0)).cast("long"))
        .withColumn("_most", F.coalesce(exact(F.col("_half")), F.lit(0)).cast("long"))
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
        .withColumn("_seat", F.explode(F.sequence("_sure", "_most")))
        .withColumn("_rank", F.row_number().over(group.orderBy((F.col(weight) / (2 * F.col("_seat") + 1)).desc(), name)))
    )
    won = F.count(F.when((F.col("_rank") <= F.col("_open")) & (F.col(weight) > 0), 1))
    return ranked.groupBy(*claims.columns).agg((F.first("_sure") + won).alias("quota"))


def source_targets(cells: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Per source its words and its target, from rows of (source_key, words).

    Sources weigh ``weights`` in turn, by code point with null last. In the order
    of weight per own word the capped sources come first, and the first one that
    isn't capped fixes the words per weight for itself and all after it.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("density").desc(), "place")
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    cap = max_repeats * F.col("source_size")
    return (
        cells.groupBy("source_key")
        .agg(F.sum("words").alias("source_size"))
        .withColumn("place", F.row_number().over(Window.orderBy((F.col("source_key") == "").asc(), F.col("source_key").cast("binary"))))
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("place") - 1, F.lit(len(weights)))))
        .withColumn("density", F.when(F.col("source_size") > 0, F.col("weight") / F.col("source_size")).otherwise(float("inf")))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onwards))
        .withColumn("turn", F.row_number().over(order))
        .withColumn("level", F.min(F.when(F.col("weight") * F.col("level") < cap, F.struct("turn", "level"))).over(everything)["level"])
        .withColumn("target", F.coalesce(F.least(cap.cast("double"), F.col("weight") * F.col("level")), F.lit(0.0)))
        .select("source_key", "source_size", "target", F.sum("source_size").over(everything).alias("all_words"))
    )


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with size, source_size, target, and what the mix takes.

    ``copies`` is how often the whole document is taken, ``part`` how many of its
    first words are taken once more, ``taken`` the words of both. Columns of ``docs`` with
    one of these names are replaced.
    """
    planned = _plan(docs, weights, max_repeats, seed)
    return planned.select(*[F.col(OWN + c).alias(c) for c in docs.columns if c not in ADDED], *ADDED)


def _plan(docs: DataFrame, weights: Sequence[float], max_repeats: int, seed: int) -> DataFrame:
    """The columns of ``docs`` under names that begin with ``OWN``, and those that the plan adds."""
    sized = (
        docs.toDF(*[OWN + c for c in docs.columns])
        .withColumn("size", word_count(F.col(OWN + "text")))
        .withColumn("source_key", F.coalesce(F.concat(F.lit("="), F.col(OWN + "source")), F.lit("")))
        .withColumn("_draw", F.xxhash64(F.lit(seed), OWN + "doc_id", "size"))
        # never null, or the join below would first filter by it and count all words once more
        .withColumn("_bucket", F.coalesce(F.pmod("_draw", F.lit(SHARDS)), F.lit(0)))
    )
    cells = sized.groupBy("source_key", "_bucket").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(cells, weights, max_repeats)
    dealt = (
        cells.join(targets, "source_key")
        .withColumn("n_shards", F.ceil(F.least(SHARDS * F.col("source_size") / F.greatest("all_words", F.lit(1)), F.col("source_size") / SHARD_WORDS)))
        .withColumn("shard", F.floor(F.col("_bucket") * F.greatest("n_shards", F.lit(1)) / SHARDS))
    )
    shards = (
        dealt.groupBy("source_key", "source_size", "target", "shard")
        .agg(F.sum("words").alias("shard_words"))
        .withColumn("blocks", F.when(F.col("shard_words") > 0, F.greatest(F.lit(1), F.round(F.col("shard_words") / BLOCK_WORDS))).otherwise(0).cast("long"))
    )
    claims = (
        shards.groupBy("source_key")
        .agg(F.sum("blocks").alias("source_blocks"), (F.first("target") / F.greatest(F.first("source_size"), F.lit(1)) * F.sum("blocks")).alias("claim"))
        .withColumn("seats", F.round(F.sum("claim").over(Window.partitionBy())).cast("long"))
    )
    quotas = apportion(claims, [], "source_key", "claim", "seats").select("source_key", F.least("quota", max_repeats * F.col("source_blocks")).alias("seats"))
    plan = apportion(shards.join(quotas, "source_key"), ["source_key"], "shard", "blocks", "seats").drop("seats")
    # the buckets of a shard follow each other, so documents are only ordered within a bucket
    in_shard = Window.partitionBy("source_key", "shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    places = dealt.select("source_key", "_bucket", "shard", (F.sum("words").over(in_shard) - F.col("words")).alias("_start"))
    places = places.join(plan, ["source_key", "shard"]).drop("shard").checkpoint()
    in_bucket = Window.partitionBy("source_key", "_bucket").orderBy("_draw", OWN + "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    extra = F.round(F.col("quota") % F.col("blocks") * F.col("shard_words") / F.col("blocks"))
    return (
        sized.join(places, ["source_key", "_bucket"])
        .withColumn("_before", F.col("_start") + F.sum("size").over(in_bucket) - F.col("size"))
        .withColumn("copies", F.coalesce(F.floor(F.col("quota") / F.nullif("blocks", F.lit(0))), F.lit(0)).cast("long"))
        .withColumn("part", F.when(F.col("blocks") > 0, F.least("size", F.greatest(F.lit(0), extra - F.col("_before")))).otherwise(0).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
        .select(*[OWN + c for c in docs.columns], *ADDED)
    )


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: a row for each time that a document is taken.

    A document that is taken in part keeps its first words and the space between them.
    """
    text = F.col(OWN + "text")
    first_words = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(f"({WORD}{SPACE}*)")), 1, F.col("part").cast("int")), "")
    whole = (F.col("part") == F.col("size")) | (F.col("_turn") <= F.col("copies"))
    times = F.col("copies") + F.when(F.col("part") > 0, 1).otherwise(0)
    return (
        _plan(docs, weights, max_repeats, seed)
        .where("taken > 0")
        .withColumn("_turn", F.explode(F.sequence(F.lit(1), times.cast("int"))))
        .withColumn(OWN + "text", F.when(whole, text).otherwise(first_words))
        .select(*[F.col(OWN + c).alias(c) for c in docs.columns])
    )
