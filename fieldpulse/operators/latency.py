"""Arrival delay and lateness.

The delay of a reading is its envelope (broker) time minus its device time, in
milliseconds; it is negative when the device clock runs ahead. These reports
help to choose watermarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.payload import delay_ms, utc_date

# Relative accuracy of approximate percentiles: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10_000


def with_delay(readings: DataFrame) -> DataFrame:
    """Readings with ``delay_ms`` = envelope time minus device time."""
    return readings.withColumn("delay_ms", delay_ms(F.col("envelope_time"), F.col("timestamp")))


def delay_by_sensor(delayed: DataFrame) -> DataFrame:
    """Per sensor: readings and least, mean and greatest delay."""
    return delayed.groupBy("sensorId").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("delay_ms").alias("min_delay_ms"),
        F.avg("delay_ms").alias("avg_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"),
    )


def delay_percentiles(delayed: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per zone: exact reading count and approximate p50, p90 and p99 delay.

    ``percentile_approx`` keeps a mergeable sketch per task, so a hot zone is
    summarised before the shuffle rather than gathered in one task.
    """
    quantiles = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    grouped = delayed.groupBy("zoneId").agg(F.count(F.lit(1)).alias("reading_count"), quantiles.alias("_q"))
    return grouped.select(
        "zoneId",
        "reading_count",
        F.col("_q")[0].alias("p50_delay_ms"),
        F.col("_q")[1].alias("p90_delay_ms"),
        F.col("_q")[2].alias("p99_delay_ms"),
    )


def delay_by_sensor_day(delayed: DataFrame) -> DataFrame:
    """Per sensor and UTC day of device time: readings and the mean, spread and extremes of delay.

    A mean that moves from day to day, or a wide spread, points at a device
    clock drifting away from broker time.
    """
    return delayed.groupBy("sensorId", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.avg("delay_ms").alias("avg_delay_ms"),
        F.stddev_samp("delay_ms").alias("stddev_delay_ms"),
        F.min("delay_ms").alias("min_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"),
    )


def late_by_zone_day(delayed: DataFrame, threshold_ms: float = 60_000.0) -> DataFrame:
    """Per zone and UTC day of device time: readings and those over ``threshold_ms`` late."""
    return delayed.groupBy("zoneId", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count(F.when(F.col("delay_ms") > threshold_ms, F.lit(1))).alias("late_count"),
    )
