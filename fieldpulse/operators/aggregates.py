"""Event-time window aggregates.

Means are unrounded and weigh every reading once, so a zone mean is a mean
over readings, not of sensor means; a NaN reading makes its window's mean NaN.
Aggregation is planned as partial aggregation per task, one shuffle on the
group keys, and a final merge, so a hot sensor or zone is pre-reduced before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.functions.windows import flatten_window, window_of

# Binary logarithm of the sketch size of approximate distinct counts: a standard
# error of 1.6 %, and nearly exact counts up to some hundred sensors. A sketch grows
# with its group, so those of small groups stay small.
SKETCH_LOG_SIZE = 12


def windowed(
    df: DataFrame,
    time_col: str,
    size: str,
    keys: Sequence[str],
    aggs: Sequence[Column],
    slide: str | None = None,
) -> DataFrame:
    """Aggregate per window of ``time_col`` and ``keys``; bounds flattened."""
    grouped = df.groupBy(window_of(time_col, size, slide).alias("window"), *keys).agg(*aggs)
    return flatten_window(grouped)


def windowed_mean(
    df: DataFrame,
    measure: str,
    keys: Sequence[str],
    time_col: str = "timestamp",
    size: str = "1 minute",
    with_count: bool = False,
) -> DataFrame:
    """Mean of ``measure`` per tumbling window and keys (``avg_<measure>``)."""
    aggs = [F.avg(measure).alias(f"avg_{measure}")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("reading_count"))
    return windowed(df, time_col, size, keys, aggs)


def zone_climate(known: DataFrame, size: str) -> DataFrame:
    """Mean temperature, mean humidity and reading count per zone and window."""
    return windowed(
        known,
        "timestamp",
        size,
        ["zoneId"],
        [
            F.avg("temperature").alias("avg_temperature"),
            F.avg("humidity").alias("avg_humidity"),
            F.count(F.lit(1)).alias("reading_count"),
        ],
    )


def active_sensors(known: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact count of distinct reporting sensors per zone and window.

    Sensors are first reduced per (window, zone, sensor), then counted, so the
    distinct step is itself pre-aggregated per task.
    """
    per_sensor = known.groupBy(window_of("timestamp", size).alias("window"), "zoneId", "sensorId").agg(
        F.count(F.lit(1)).alias("_readings")
    )
    counted = per_sensor.groupBy("window", "zoneId").agg(F.count(F.lit(1)).alias("active_sensors"))
    return flatten_window(counted)


def approx_active_sensors(known: DataFrame, size: str = "1 hour") -> DataFrame:
    """HyperLogLog estimate of distinct reporting sensors per zone and window."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("sensorId", SKETCH_LOG_SIZE))
    return windowed(known, "timestamp", size, ["zoneId"], [estimate.alias("approx_active_sensors")])


def zone_conditions(known: DataFrame, measures: Sequence[str], size: str = "1 minute") -> DataFrame:
    """Mean of each of ``measures`` per zone and window, side by side.

    ``known`` stacks readings of several kinds, with null for what a kind doesn't measure.
    So there is one aggregation and no join, a mean rests on its own kind alone, and it is
    null where the zone has no reading of that kind in the window.
    """
    return windowed(known, "timestamp", size, ["zoneId"], [F.avg(m).alias(f"avg_{m}") for m in measures])


def deviation_from_zone(known: DataFrame, measures: Sequence[str] = ("temperature", "humidity"), size: str = "1 hour") -> DataFrame:
    """Per sensor and window, its means and those over the readings of its zone's other sensors.

    Readings are first summed per sensor. The sums of the others are running sums over
    the sensors before it and over those after it, never a total with its own part taken
    away, so a sensor's values have no effect on what it is compared with, not even by
    rounding. Without other sensors in the zone and window the ``others_`` means are null.
    """
    per_sensor = known.groupBy(window_of("timestamp", size).alias("window"), "zoneId", "sensorId").agg(
        F.count(F.lit(1)).alias("reading_count"), *[F.sum(m).alias(f"_{m}") for m in measures]
    )
    in_zone = Window.partitionBy("window", "zoneId")
    sides = [in_zone.orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("sensorId"), F.desc("sensorId"))]

    def others(column: str) -> Column:
        before, after = (F.coalesce(F.sum(column).over(side), F.lit(0)) for side in sides)
        return before + after

    summed = per_sensor.select("*", others("reading_count").alias("_n"), *[others(f"_{m}").alias(f"_others{m}") for m in measures])
    own = [(F.col(f"_{m}") / F.col("reading_count")).alias(f"avg_{m}") for m in measures]
    rest = [F.when(F.col("_n") > 0, F.col(f"_others{m}") / F.col("_n")).alias(f"others_avg_{m}") for m in measures]
    return flatten_window(summed.select("window", "zoneId", "sensorId", "reading_count", *own, *rest))


def shift_event_time(messages: DataFrame, delay: str = "5 seconds", id_col: str = "msg_offset") -> DataFrame:
    """Records as numbered events timed ``delay`` before the record time.

    ``id_col`` numbers the events: the broker offset for topic records, the
    ``value`` counter for rate-source rows.
    """
    return messages.select(
        F.col(id_col).alias("eventId"),
        (F.col("timestamp") - F.expr(f"INTERVAL {delay}")).alias("eventTime"),
    )


def sliding_event_count(events: DataFrame, size: str = "1 minute", slide: str = "30 seconds") -> DataFrame:
    """Events with a non-null id per sliding window (each event in two)."""
    return windowed(events, "eventTime", size, [], [F.count("eventId").alias("eventCount")], slide)


def tumbling_count(df: DataFrame, time_col: str = "timestamp", size: str = "1 minute", keys: Sequence[str] = ()) -> DataFrame:
    """Rows per tumbling window (and keys), as ``count``."""
    return windowed(df, time_col, size, keys, [F.count(F.lit(1)).alias("count")])
