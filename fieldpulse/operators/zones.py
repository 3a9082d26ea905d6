"""Zone enrichment and registry reports.

Sensors are placed in zones by the registry (``sensor_id``, ``zone_id``).
Matching is exact: case, blanks and Unicode count. A reading whose sensor is
missing, or registered with a null zone, gets the zone ``'unknown'``.

Joins with the registry carry no hint: the planner broadcasts it if its bytes allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.functions.payload import strip_edges
from fieldpulse.functions.windows import window_of

UNKNOWN_ZONE = "unknown"


def zone_lookup(zones: DataFrame) -> DataFrame:
    """Registry rows as ``(_zone_sensor, _zone)``; the planner broadcasts them if their bytes allow."""
    return zones.select(F.col("sensor_id").alias("_zone_sensor"), F.col("zone_id").alias("_zone"))


def add_zone(
    readings: DataFrame,
    zones: DataFrame,
    key: str = "sensorId",
) -> DataFrame:
    """Set ``zoneId`` from the registry; ``'unknown'`` when unmatched or null.

    One output row per input row (registry ids are unique). An existing
    ``zoneId`` column is overwritten in place; otherwise it is appended.
    """
    lookup = zone_lookup(zones)
    joined = readings.join(lookup, readings[key] == lookup["_zone_sensor"], "left")
    zone = F.coalesce(F.col("_zone"), F.lit(UNKNOWN_ZONE)).alias("zoneId")
    if "zoneId" in readings.columns:
        cols = [zone if c == "zoneId" else readings[c] for c in readings.columns]
    else:
        cols = [readings[c] for c in readings.columns] + [zone]
    return joined.select(*cols)


def add_zone_at(readings: DataFrame, history: DataFrame, key: str = "sensorId", time: str = "timestamp") -> DataFrame:
    """Set ``zoneId`` to the zone where the sensor stood at the reading's time.

    ``history`` has ``sensor_id``, ``zone_id`` and ``valid_from``, with an entry for each
    move. The latest entry at or before the reading counts; without one, or if its zone
    is null, the zone is ``'unknown'``. Entries are first gathered into one sorted array per
    sensor, so each reading meets one row and none is doubled or lost, however often a
    sensor moves. An existing ``zoneId`` is overwritten in place, otherwise it is appended.
    """
    moves = history.groupBy(F.col("sensor_id").alias("_moved")).agg(F.sort_array(F.collect_list(F.struct("valid_from", "zone_id"))).alias("_moves"))
    joined = readings.join(moves, readings[key] == moves["_moved"], "left")
    so_far = F.filter("_moves", lambda move: move["valid_from"] <= readings[time])
    zone = F.coalesce(F.try_element_at(so_far, F.lit(-1))["zone_id"], F.lit(UNKNOWN_ZONE))
    return joined.withColumn("zoneId", zone).select(*dict.fromkeys([*readings.columns, "zoneId"]))


def known_zone(zoned: DataFrame) -> DataFrame:
    """Readings whose sensor is mapped to a zone."""
    return zoned.where(F.col("zoneId") != UNKNOWN_ZONE)


def unknown_zone(zoned: DataFrame) -> DataFrame:
    """Readings from sensors with no zone, one row per reading."""
    return zoned.where(F.col("zoneId") == UNKNOWN_ZONE)


def unmapped_summary(unknown: DataFrame) -> DataFrame:
    """Per unmapped sensor: reading count and first and last device time."""
    return unknown.groupBy("sensorId").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def readings_per_zone_sensor(zoned: DataFrame) -> DataFrame:
    """Per (zone, sensor): reading count and first and last device time."""
    return zoned.groupBy("zoneId", "sensorId").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def reporting_sensors(readings: DataFrame) -> DataFrame:
    """Distinct sensor ids with their reading counts (pre-aggregated)."""
    return readings.groupBy("sensorId").agg(F.count(F.lit(1)).alias("reading_count"))


def silent_sensors(zones: DataFrame, readings: DataFrame) -> DataFrame:
    """Registry rows whose id matches no reading exactly, null zones included."""
    reporting = reporting_sensors(readings).select(F.col("sensorId").alias("_sid"))
    return zones.join(reporting, zones["sensor_id"] == reporting["_sid"], "left_anti").select("sensor_id", "zone_id")


def normalized_id(sensor_id) -> F.Column:
    """An id with edge control characters and blanks removed, ASCII lower-cased."""
    return F.translate(strip_edges(sensor_id), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def corrected_registry(zones: DataFrame) -> DataFrame:
    """The registry with mistyped ids replaced by their normal form.

    Ids that share a normal form with another row stay as they are, since it can't be
    told which sensor is meant.
    """
    norm = normalized_id(F.col("sensor_id"))
    shared = F.count(F.lit(1)).over(Window.partitionBy(norm)) > 1
    return zones.select(F.when(shared, F.col("sensor_id")).otherwise(norm).alias("sensor_id"), "zone_id")


def near_misses(zones: DataFrame, readings: DataFrame) -> DataFrame:
    """Registry ids that match no reading exactly but do after normalising.

    ``reading_count`` counts the readings whose id has the same normal form.
    Readings are reduced once to one row per distinct id and stacked with the
    registry ids; grouping by exact id tells which registry ids have exact
    readings, and a window over each normal form totals its readings. Window
    groups hold distinct spellings of one id, never readings, and no join
    pairs rows up.
    """
    registered = zones.select(
        F.col("sensor_id").alias("_id"), "zone_id", F.lit(True).alias("_registered"), F.lit(0).cast("bigint").alias("_n")
    )
    reported = reporting_sensors(readings).select(
        F.col("sensorId").alias("_id"),
        F.lit(None).cast("string").alias("zone_id"),
        F.lit(False).alias("_registered"),
        F.col("reading_count").alias("_n"),
    )
    per_id = registered.unionByName(reported).groupBy("_id").agg(
        F.max("_registered").alias("_registered"),
        F.max("zone_id").alias("zone_id"),
        F.sum("_n").alias("_n"),
    )
    per_norm = Window.partitionBy(normalized_id(F.col("_id")))
    totals = per_id.select("*", F.sum("_n").over(per_norm).alias("reading_count"))
    misses = totals.where(F.col("_registered") & (F.col("_n") == 0) & (F.col("reading_count") > 0))
    return misses.select(F.col("_id").alias("sensor_id"), "zone_id", "reading_count")


def registered_per_zone(zones: DataFrame) -> DataFrame:
    """Registered sensors per zone (rows with a null zone are not in any zone)."""
    return (
        zones.where(F.col("zone_id").isNotNull())
        .groupBy(F.col("zone_id").alias("zoneId"))
        .agg(F.count(F.lit(1)).alias("registered_sensors"))
    )


def reporting_coverage(active: DataFrame, zones: DataFrame, messages: DataFrame) -> DataFrame:
    """Active sensors per zone and hour against the zone's registered sensors.

    ``active`` has ``windowStart``, ``windowEnd``, ``zoneId`` and ``active_sensors``
    for hours. Every registered zone has a row for each hour from the first to the
    last of ``messages``, by the broker's clock; in a silent hour its coverage is 0.
    """
    registered = registered_per_zone(zones)
    first, last = (
        messages.agg(bound("timestamp").alias("t")).select(window_of("t", "1 hour").start).scalar() for bound in (F.min, F.max)
    )
    hours = registered.select("*", F.sequence(first, last, F.expr("INTERVAL 1 HOUR")).alias("_hours"))
    silent = hours.select("*", F.explode("_hours").alias("windowStart")).select(
        "windowStart",
        (F.col("windowStart") + F.expr("INTERVAL 1 HOUR")).alias("windowEnd"),
        "zoneId",
        "registered_sensors",
        F.lit(0).cast("long").alias("active_sensors"),
    )
    reported = active.join(registered, "zoneId").select(*silent.columns)
    counted = silent.union(reported).groupBy(*silent.columns[:-1]).agg(F.max("active_sensors").alias("active_sensors"))
    return counted.withColumn("coverage", F.col("active_sensors") / F.col("registered_sensors"))
