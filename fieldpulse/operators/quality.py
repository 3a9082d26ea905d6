"""Data-quality reports on topic dumps and validation outcomes.

Broker dumps repeat records (same partition and offset) and producers resend
payloads under new offsets. These reports find both, count quarantined
messages by reason, and reconcile what was read against what was landed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.functions.windows import flatten_window, window_of
from fieldpulse.operators.aggregates import windowed
from fieldpulse.operators.zones import UNKNOWN_ZONE


def deduplicate_records(messages: DataFrame) -> DataFrame:
    """One row per (msg_partition, msg_offset); copies of a pair are equal."""
    return messages.dropDuplicates(["msg_partition", "msg_offset"])


def duplicate_records(labelled: DataFrame) -> DataFrame:
    """(topic, partition, offset) pairs that occur in two or more rows."""
    counted = labelled.groupBy("topic", "msg_partition", "msg_offset").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def resent_payloads(labelled: DataFrame) -> DataFrame:
    """Payloads sent as two or more distinct broker records, per topic.

    Hashes of all payloads are grouped first. Only payloads whose hash occurs in
    several records go on, to be compared exactly.
    """
    sent = labelled.where(F.col("value").isNotNull()).withColumn("_hash", F.xxhash64("value"))
    record = F.struct("msg_partition", "msg_offset")
    several = sent.groupBy("topic", "_hash").agg(F.min(record).alias("a"), F.max(record).alias("b")).where("a <> b")
    candidates = sent.join(several.select("topic", "_hash"), ["topic", "_hash"], "left_semi")
    records = candidates.groupBy("topic", "value", "msg_partition", "msg_offset").agg(F.min("timestamp").alias("timestamp"))
    per_value = records.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return per_value.where(F.col("records") > 1)


def finite(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Readings whose ``measures`` are all finite numbers."""
    infinite = F.lit(float("inf"))
    for m in measures:
        readings = readings.where(~F.isnan(m) & (F.abs(m) != infinite))
    return readings


def non_finite(valid: DataFrame) -> DataFrame:
    """Valid readings whose temperature or humidity is NaN or infinite."""

    def bad(c: str):
        return F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(float("inf")))

    return valid.where(bad("temperature") | bad("humidity"))


def invalid_counts(invalid: DataFrame, size: str = "1 hour") -> DataFrame:
    """Quarantined messages per window of arrival and reason."""
    return windowed(invalid, "envelope_time", size, ["error_code"], [F.count(F.lit(1)).alias("invalid_count")])


def invalid_by_key(invalid: DataFrame) -> DataFrame:
    """Quarantined messages per producer key and reason, with first and last arrival."""
    return invalid.groupBy("msg_key", "error_code").agg(
        F.count(F.lit(1)).alias("invalid_count"),
        F.min("envelope_time").alias("first_seen"),
        F.max("envelope_time").alias("last_seen"),
    )


def reconcile(outcomes: DataFrame, size: str = "1 hour") -> DataFrame:
    """Records read, landed, unmapped and quarantined per window of arrival.

    ``outcomes`` has one row per record with ``envelope_time``, ``error_code``
    and ``zoneId`` (null for invalid records).
    """
    valid = F.col("error_code").isNull()
    grouped = outcomes.groupBy(window_of("envelope_time", size).alias("window")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(valid, F.lit(1))).alias("landed"),
        F.count(F.when(valid & (F.col("zoneId") == UNKNOWN_ZONE), F.lit(1))).alias("unmapped"),
        F.count(F.when(~valid, F.lit(1))).alias("quarantined"),
    )
    return flatten_window(grouped)


def messages_per_window(labelled: DataFrame, size: str = "1 minute") -> DataFrame:
    """Broker records and null payloads per topic and window of envelope time."""
    grouped = labelled.groupBy("topic", window_of("timestamp", size).alias("window")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("null_payloads"),
    )
    return grouped.select(
        "topic",
        F.col("window.start").alias("windowStart"),
        F.col("window.end").alias("windowEnd"),
        "record_count",
        "null_payloads",
    )


def reporting_gaps(readings: DataFrame, messages: DataFrame, min_gap_minutes: int = 10) -> DataFrame:
    """Silences of at least ``min_gap_minutes`` after a sensor's active minutes.

    A gap runs from the end of one active minute to the start of the next. For a
    sensor that never returned it is ``still_silent`` and runs to the end of the last
    minute of ``messages``, by the broker's clock.

    Readings are first reduced to distinct (sensor, UTC minute of device time)
    pairs, so each sensor's ordered window holds at most one row per minute of
    the feed's time span, however many readings a busy sensor sends.
    """
    minute = window_of("timestamp", "1 minute").start
    active = readings.groupBy("sensorId", minute.alias("minute")).agg(F.count(F.lit(1)).alias("_readings"))
    ordered = Window.partitionBy("sensorId").orderBy("minute")
    feed_end = messages.agg(F.max("timestamp").alias("t")).select(window_of("t", "1 minute").end).scalar()
    nxt = active.select("sensorId", "minute", F.lead("minute").over(ordered).alias("next_minute"))
    gaps = nxt.select(
        "sensorId",
        (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("gap_start"),
        F.coalesce("next_minute", feed_end).alias("gap_end"),
        F.col("next_minute").isNull().alias("still_silent"),
    )
    silent = ((F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(60_000_000)).cast("bigint")
    return gaps.withColumn("silent_minutes", silent).where(F.col("silent_minutes") >= min_gap_minutes)


def stuck_sensors(readings: DataFrame, size: str = "1 hour", min_readings: int = 5) -> DataFrame:
    """Sensor windows where every reading repeats one temperature and one humidity.

    A probe that keeps sending the same values for ``min_readings`` or more
    readings in a window is likely stuck. Computed with partial-then-final
    min/max/count per (window, sensor); no ordering of readings is needed.
    """
    grouped = readings.groupBy(window_of("timestamp", size).alias("window"), "sensorId").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("temperature").alias("_t_min"),
        F.max("temperature").alias("_t_max"),
        F.min("humidity").alias("_h_min"),
        F.max("humidity").alias("_h_max"),
    )
    stuck = grouped.where(
        (F.col("reading_count") >= min_readings)
        & (F.col("_t_min") == F.col("_t_max"))
        & (F.col("_h_min") == F.col("_h_max"))
    )
    return stuck.select(
        F.col("window.start").alias("windowStart"),
        F.col("window.end").alias("windowEnd"),
        "sensorId",
        "reading_count",
        F.col("_t_min").alias("temperature"),
        F.col("_h_min").alias("humidity"),
    )
