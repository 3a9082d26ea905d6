"""Batch jobs over the topic dumps and the zone registry.

Each job takes a session and the folder holding ``th_messages``,
``co2_messages``, ``soil_messages`` and ``sensor_zones`` (as
``<name>.parquet``), and returns a lazy DataFrame. ``now`` bounds device
times in validation; by default it is the current time.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.kinds import CO2, KINDS, SOIL_MOISTURE, TEMPERATURE_HUMIDITY, SensorKind
from fieldpulse.operators import aggregates, latency, quality, validation, zones
from fieldpulse.sources import wire
from fieldpulse.sources.tables import job_dir
from fieldpulse.sources.topics import ZONE_TABLE, labelled_topics, read_messages, read_zones, table_path

Now = str | datetime | None


def th_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, TEMPERATURE_HUMIDITY.table))


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope times of all temperature/humidity messages."""
    return read_messages(spark, table_path(data_dir, TEMPERATURE_HUMIDITY.table), spread=False).select("timestamp")


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, table_path(data_dir, ZONE_TABLE))


def validated(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    return validation.validate_readings(th_messages(spark, data_dir), now)


def zoned_readings(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Valid readings with zones, plus the envelope time."""
    valid = validation.valid_readings(th_messages(spark, data_dir), now).select(
        "sensorId", "temperature", "humidity", "timestamp", "envelope_time"
    )
    return zones.add_zone(valid, registry(spark, data_dir))


def _reading_columns(df: DataFrame) -> DataFrame:
    return df.select("sensorId", "temperature", "humidity", "timestamp", "zoneId")


def known_readings(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    return zones.known_zone(zoned_readings(spark, data_dir, now))


def parsed_kind(spark: SparkSession, data_dir: str, kind: SensorKind) -> DataFrame:
    return validation.parse_envelope_timed(read_messages(spark, table_path(data_dir, kind.table)), kind)


# Field checks and validation -------------------------------------------------


def check_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field count of every temperature/humidity payload; flags counts other than four."""
    return validation.check_field_count(th_messages(spark, data_dir))


def check_sensor_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor id field of four-field payloads against the allowed characters."""
    return validation.check_sensor_id(th_messages(spark, data_dir))


def check_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and humidity of four-field payloads read as numbers."""
    return validation.check_measurements(th_messages(spark, data_dir))


def check_timestamp_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device time of four-field payloads parsed; unparseable ones flagged."""
    return validation.check_timestamp_format(th_messages(spark, data_dir))


def check_timestamp_range(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Parsed device times outside (epoch, now) flagged."""
    return validation.check_timestamp_range(th_messages(spark, data_dir), now)


def validate_readings(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Each temperature/humidity message with its reading or first error."""
    return validated(spark, data_dir, now)


def parse_temperature_humidity(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Strict ingest; the job fails on the first invalid message."""
    return validation.parse_temperature_humidity(th_messages(spark, data_dir), now)


def parse_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict CO2 ingest stamped with envelope time; fails on a malformed message."""
    return parsed_kind(spark, data_dir, CO2)


def parse_soil_moisture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict soil-moisture ingest stamped with envelope time; fails on a malformed message."""
    return parsed_kind(spark, data_dir, SOIL_MOISTURE)


def split_valid_readings(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Typed readings of the messages that pass validation."""
    return validation.split_valid(validated(spark, data_dir, now))


def split_invalid_readings(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Messages that fail validation, with the raw payload and the reason."""
    return validation.invalid_messages(th_messages(spark, data_dir), now)


# Zones -----------------------------------------------------------------------


def add_zone(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Valid readings with their zone, 'unknown' for unmapped sensors."""
    return _reading_columns(zoned_readings(spark, data_dir, now))


def known_zone_readings(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Zoned readings whose sensor is mapped to a zone."""
    return _reading_columns(known_readings(spark, data_dir, now))


def unknown_zone_readings(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Every reading from a sensor with no zone, without deduplication."""
    return _reading_columns(zones.unknown_zone(zoned_readings(spark, data_dir, now)))


def unmapped_device_summary(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Each unmapped sensor with reading count and first and last device time."""
    return zones.unmapped_summary(zones.unknown_zone(zoned_readings(spark, data_dir, now)))


def readings_per_zone_sensor(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Readings per zone and sensor, the partitions of the consolidated table."""
    return zones.readings_per_zone_sensor(zoned_readings(spark, data_dir, now))


def silent_registered_sensors(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Registered sensors that sent no valid reading."""
    valid = validation.valid_readings(th_messages(spark, data_dir), now)
    return zones.silent_sensors(registry(spark, data_dir), valid)


def zone_map_near_misses(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Registry ids that match readings only after trimming and ignoring case."""
    valid = validation.valid_readings(th_messages(spark, data_dir), now)
    return zones.near_misses(registry(spark, data_dir), valid)


# Window aggregates -----------------------------------------------------------


def avg_temperature_by_zone(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Mean temperature per mapped zone and one-minute window of device time."""
    return aggregates.windowed_mean(known_readings(spark, data_dir, now), "temperature", ["zoneId"])


def avg_humidity_by_zone(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Mean humidity per mapped zone and one-minute window of device time."""
    return aggregates.windowed_mean(known_readings(spark, data_dir, now), "humidity", ["zoneId"])


def avg_temperature_by_sensor(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Mean temperature and count per sensor and one-minute window, unmapped included."""
    valid = validation.valid_readings(th_messages(spark, data_dir), now)
    return aggregates.windowed_mean(valid, "temperature", ["sensorId"], with_count=True)


def hourly_zone_climate(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Hourly mean temperature, mean humidity and count per mapped zone."""
    return aggregates.zone_climate(known_readings(spark, data_dir, now), "1 hour")


def daily_zone_climate(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Daily (UTC) mean temperature, mean humidity and count per mapped zone."""
    return aggregates.zone_climate(known_readings(spark, data_dir, now), "1 day")


def weekly_zone_climate(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Seven-day (epoch-aligned, Thursday start) climate per mapped zone."""
    return aggregates.zone_climate(known_readings(spark, data_dir, now), "7 days")


def active_sensors_by_zone(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Exact distinct reporting sensors per mapped zone and hour."""
    return aggregates.active_sensors(known_readings(spark, data_dir, now))


def approx_active_sensors_by_zone(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Approximate distinct reporting sensors per mapped zone and hour."""
    return aggregates.approx_active_sensors(known_readings(spark, data_dir, now))


def zone_reporting_coverage(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Per registered zone and hour of the feed: registered sensors, reporting sensors and their ratio."""
    active = aggregates.active_sensors(known_readings(spark, data_dir, now))
    return zones.reporting_coverage(active, registry(spark, data_dir), arrivals(spark, data_dir))


def avg_co2_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CO2 per sensor and one-minute window of envelope time."""
    return aggregates.windowed_mean(parsed_kind(spark, data_dir, CO2), "co2Level", ["sensorId"])


def avg_soil_moisture_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean soil moisture per sensor and one-minute window of envelope time."""
    return aggregates.windowed_mean(parsed_kind(spark, data_dir, SOIL_MOISTURE), "soilMoisture", ["sensorId"])


def _zoned_kind(spark: SparkSession, data_dir: str, kind: SensorKind) -> DataFrame:
    return zones.known_zone(zones.add_zone(parsed_kind(spark, data_dir, kind), registry(spark, data_dir)))


def avg_co2_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CO2 per mapped zone and one-minute window of envelope time."""
    return aggregates.windowed_mean(_zoned_kind(spark, data_dir, CO2), "co2Level", ["zoneId"])


def avg_soil_moisture_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean soil moisture per mapped zone and one-minute window of envelope time."""
    return aggregates.windowed_mean(_zoned_kind(spark, data_dir, SOIL_MOISTURE), "soilMoisture", ["zoneId"])


def unified_zone_conditions(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Mean temperature, humidity, CO2 and soil moisture side by side, per mapped zone and minute."""
    readings = validation.valid_readings(th_messages(spark, data_dir), now).select("sensorId", "timestamp", "temperature", "humidity")
    for kind in (CO2, SOIL_MOISTURE):
        parsed = parsed_kind(spark, data_dir, kind).select("sensorId", "timestamp", *kind.measures)
        readings = readings.unionByName(parsed, allowMissingColumns=True)
    known = zones.known_zone(zones.add_zone(readings, registry(spark, data_dir)))
    return aggregates.zone_conditions(known, [m for kind in KINDS for m in kind.measures])


def sensor_zone_deviation(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Hourly means of each sensor against those of its zone's other sensors, to find probes that read wrong."""
    known = known_readings(spark, data_dir, now)
    return aggregates.deviation_from_zone(quality.finite(known, ("temperature", "humidity")))


def zone_at_reading_time(spark: SparkSession, data_dir: str, history: DataFrame, now: Now = None) -> DataFrame:
    """Valid readings with the zone where their sensor stood at the time, by a ``history`` of moves."""
    valid = validation.valid_readings(th_messages(spark, data_dir), now).select("sensorId", "temperature", "humidity", "timestamp")
    return zones.add_zone_at(valid, history)


def shift_event_time(spark: SparkSession, data_dir: str, delay: str = "5 seconds") -> DataFrame:
    """Broker records as events timed ``delay`` before the record time."""
    return aggregates.shift_event_time(th_messages(spark, data_dir), delay)


def sliding_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per one-minute window sliding by thirty seconds."""
    return aggregates.sliding_event_count(aggregates.shift_event_time(th_messages(spark, data_dir)))


def tumbling_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records per one-minute window of envelope time."""
    return aggregates.tumbling_count(th_messages(spark, data_dir))


def messages_per_minute_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records and null payloads per topic and minute of envelope time."""
    return quality.messages_per_window(labelled_topics(spark, data_dir, columns=("value", "timestamp")))


# Data quality ----------------------------------------------------------------


def deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperature/humidity topic with each (partition, offset) once."""
    return quality.deduplicate_records(th_messages(spark, data_dir))


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records present more than once, per topic, partition and offset."""
    return quality.duplicate_records(labelled_topics(spark, data_dir, columns=("msg_partition", "msg_offset")))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads sent as more than one broker record, per topic."""
    labelled = labelled_topics(spark, data_dir, columns=("msg_partition", "msg_offset", "value", "timestamp"))
    return quality.resent_payloads(labelled)


def non_finite_readings(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Valid readings carrying NaN or infinite values."""
    valid = validation.valid_readings(th_messages(spark, data_dir), now)
    return quality.non_finite(valid).select(
        "msg_partition", "msg_offset", "sensorId", "temperature", "humidity", "timestamp"
    )


def sensor_reporting_gaps(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Per sensor, silences of ten minutes or more after a minute with readings."""
    valid = validation.valid_readings(th_messages(spark, data_dir), now).select("sensorId", "timestamp")
    return quality.reporting_gaps(valid, arrivals(spark, data_dir))


def stuck_sensor_readings(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Sensor hours with five or more readings that all repeat the same values."""
    valid = validation.valid_readings(th_messages(spark, data_dir), now).select("sensorId", "temperature", "humidity", "timestamp")
    return quality.stuck_sensors(valid)


def invalid_reading_counts(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Quarantined messages per hour of arrival and reason."""
    return quality.invalid_counts(validation.invalid_messages(th_messages(spark, data_dir), now))


def invalid_readings_by_key(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Quarantined messages per producer key and reason."""
    return quality.invalid_by_key(validation.invalid_messages(th_messages(spark, data_dir), now, keep=("msg_key",)))


def ingest_reconciliation(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Records read, landed, unmapped and quarantined per hour of arrival."""
    checked = validated(spark, data_dir, now)
    outcomes = zones.add_zone(checked.select("envelope_time", "sensorId", "error_code"), registry(spark, data_dir))
    outcomes = outcomes.withColumn("zoneId", F.when(F.col("error_code").isNull(), F.col("zoneId")))
    return quality.reconcile(outcomes)


# Latency ---------------------------------------------------------------------


def arrival_delay_by_sensor(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Per sensor: least, mean and greatest delay from device clock to broker."""
    valid = validation.valid_readings(th_messages(spark, data_dir), now)
    return latency.delay_by_sensor(latency.with_delay(valid))


def sensor_clock_drift(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Per sensor and UTC day: mean, spread and extremes of arrival delay."""
    valid = validation.valid_readings(th_messages(spark, data_dir), now)
    return latency.delay_by_sensor_day(latency.with_delay(valid))


def arrival_delay_percentiles(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Per zone: approximate p50, p90 and p99 arrival delay."""
    return latency.delay_percentiles(latency.with_delay(zoned_readings(spark, data_dir, now)))


def late_readings_by_zone_day(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Per zone and UTC day: readings and those more than a minute late."""
    return latency.late_by_zone_day(latency.with_delay(zoned_readings(spark, data_dir, now)))


# Wire ------------------------------------------------------------------------


def encode_messages(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Valid readings rendered back into wire messages keyed by sensor."""
    return wire.encode_readings(validation.split_valid(validated(spark, data_dir, now)))


def republish_readings(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Write the readings of all three topics out as wire messages, and return what was written."""
    path = f"{job_dir(spark, 'republish_readings', data_dir)}/{uuid.uuid4().hex}"
    messages = encode_messages(spark, data_dir, now)
    for kind in (CO2, SOIL_MOISTURE):
        messages = messages.union(wire.encode_readings(parsed_kind(spark, data_dir, kind), kind))
    wire.write_messages(messages, path)
    return spark.read.parquet(path)
