"""Streaming jobs over the topic dumps, each run until its input is consumed.

Each job reads the topic tables in ``data_dir`` as file streams with a fixed
schema, writes through checkpointed sinks into a job folder under the
cluster's shared folder (``spark.checkpoint.dir``), and returns the result
table read back. The job folder is stable within one application, so running
a job again resumes from its checkpoints and adds nothing.

Runs here use the available-now trigger, which processes the whole input in
bounded micro-batches and stops. Deployed monitors pass their cadence
instead (``streaming.sinks``: 5 s landing, 60 s consolidation, 10 s averages,
20 s unmapped feed, 30 s sliding counts).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldpulse.functions.cluster import parallelism
from fieldpulse.kinds import CO2, KINDS, SOIL_MOISTURE, TEMPERATURE_HUMIDITY, SensorKind
from fieldpulse.sources.partitioned import PartitionedTable, read_partitioned
from fieldpulse.sources.tables import (
    JSON_EXPORT,
    MERGE_TABLE,
    READING_SCHEMA,
    job_dir,
    table_at,
)
from fieldpulse.sources.topics import ZONE_TABLE, read_message_stream, read_messages, read_zones, table_path
from fieldpulse.operators import validation, zones
from fieldpulse.streaming import consolidation, landing, latest, monitors, pipeline
from fieldpulse.streaming.sinks import await_all, drain_and_stop, read_latest_snapshot, start_table_sink

Now = str | datetime | None


def _stream(spark: SparkSession, data_dir: str, kind: SensorKind) -> DataFrame:
    return read_message_stream(spark, table_path(data_dir, kind.table))


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, table_path(data_dir, ZONE_TABLE))


def _landing_tables(spark: SparkSession, data_dir: str, job: str) -> landing.LandingTables:
    return landing.LandingTables(job_dir(spark, job, data_dir))


def land(spark: SparkSession, data_dir: str, tables: landing.LandingTables, now: Now = None) -> None:
    """Land the temperature/humidity topic into ``tables`` until it is consumed."""
    landing.land_available(spark, _stream(spark, data_dir, TEMPERATURE_HUMIDITY), _registry(spark, data_dir), tables, now)


def land_raw_readings(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Stream messages into the raw table with zones and quarantine the invalid ones.

    Returns the raw table's content.
    """
    tables = _landing_tables(spark, data_dir, "land_raw_readings")
    land(spark, data_dir, tables, now)
    return landing.read_raw(spark, tables)


def backfill_raw_readings(spark: SparkSession, data_dir: str, now: Now = None, tables: landing.LandingTables | None = None) -> DataFrame:
    """Backfill the raw and quarantine tables from the whole topic dump, read as a batch.

    Records that were landed before, by a stream or a backfill, are left out.
    Returns the raw table's content.
    """
    tables = tables or _landing_tables(spark, data_dir, "backfill_raw_readings")
    messages = read_messages(spark, table_path(data_dir, TEMPERATURE_HUMIDITY.table))
    landing.backfill(spark, messages, _registry(spark, data_dir), tables, now)
    return landing.read_raw(spark, tables)


def _consolidated(spark: SparkSession, data_dir: str, job: str, now: Now = None) -> tuple[landing.LandingTables, str]:
    tables = _landing_tables(spark, data_dir, job)
    land(spark, data_dir, tables, now)
    merge = table_at(tables.base, MERGE_TABLE)
    await_all([consolidation.start_consolidation(spark, tables.raw, merge, trigger=None)])
    return tables, merge


def consolidate_readings(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Copy landed raw rows into the table partitioned by zone and sensor."""
    tables, merge = _consolidated(spark, data_dir, "consolidate_readings", now)
    return consolidation.read_consolidated(spark, merge, consolidation.current_schema(spark, tables.raw))


def rezone_landed_readings(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Correct mistyped ids in the registry, and bring the zones of consolidated readings up to date.

    Returns the partitioned table's content.
    """
    tables, merge = _consolidated(spark, data_dir, "rezone_landed_readings", now)
    table = PartitionedTable(merge, consolidation.current_schema(spark, tables.raw))
    consolidation.rezone(spark, table, zones.corrected_registry(_registry(spark, data_dir)))
    return read_partitioned(spark, table)


def export_readings_json(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Export the partitioned readings as JSON lines, partitioned the same way."""
    tables, merge = _consolidated(spark, data_dir, "export_readings_json", now)
    export = table_at(tables.base, JSON_EXPORT)
    await_all([consolidation.start_json_export(spark, merge, export, trigger=None)])
    return consolidation.read_json_export(spark, export)


def _run_average(spark: SparkSession, aggregate: DataFrame, job: str, data_dir: str, output_mode: str) -> DataFrame:
    path = table_at(job_dir(spark, job, data_dir), job)
    await_all([monitors.start_average(aggregate, path, output_mode, trigger=None)])
    return _read_average(spark, path, output_mode)


def _read_average(spark: SparkSession, path: str, output_mode: str) -> DataFrame:
    return read_latest_snapshot(spark, path) if output_mode == "complete" else spark.read.parquet(path)


def zone_temperature_monitor(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Per-zone one-minute average temperature in complete mode."""
    agg = monitors.zone_temperature(_stream(spark, data_dir, TEMPERATURE_HUMIDITY), _registry(spark, data_dir), now)
    return _run_average(spark, agg, "zone_temperature_monitor", data_dir, "complete")


def zone_temperature_append(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Per-zone one-minute average temperature, each window emitted once when closed."""
    agg = monitors.zone_temperature(_stream(spark, data_dir, TEMPERATURE_HUMIDITY), _registry(spark, data_dir), now)
    return _run_average(spark, agg, "zone_temperature_append", data_dir, "append")


def late_rows_dropped(spark: SparkSession, data_dir: str, dump: str, path: str, now: Now = None) -> DataFrame:
    """Readings that the append-mode zone average drops as late, per window and zone.

    Replays ``dump``, a folder of temperature/humidity message files, one file per
    micro-batch in the order they were written. All cores share the messages of a
    file. ``path`` is a new folder for the stream's output.
    """
    stream = read_message_stream(spark, dump, max_files_per_trigger=1, partitions=parallelism(spark))
    return monitors.late_rows_dropped(spark, stream, read_messages(spark, dump), _registry(spark, data_dir), path, now)


def zone_humidity_append(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Per-zone one-minute average humidity, each window emitted once when closed."""
    valid = validation.valid_readings(_stream(spark, data_dir, TEMPERATURE_HUMIDITY), now).select(
        "sensorId", "temperature", "humidity", "timestamp"
    )
    agg = monitors.zone_average(zones.add_zone(valid, _registry(spark, data_dir)), measure="humidity")
    return _run_average(spark, agg, "zone_humidity_append", data_dir, "append")


def co2_sensor_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor one-minute average CO2 in complete mode."""
    return _run_average(spark, monitors.sensor_average(_stream(spark, data_dir, CO2), CO2), "co2_sensor_monitor", data_dir, "complete")


def co2_sensor_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor one-minute average CO2, each window emitted once when closed."""
    return _run_average(spark, monitors.sensor_average(_stream(spark, data_dir, CO2), CO2), "co2_sensor_append", data_dir, "append")


def soil_moisture_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor one-minute average soil moisture in complete mode."""
    agg = monitors.sensor_average(_stream(spark, data_dir, SOIL_MOISTURE), SOIL_MOISTURE)
    return _run_average(spark, agg, "soil_moisture_monitor", data_dir, "complete")


def soil_moisture_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor one-minute average soil moisture, each window emitted once when closed."""
    agg = monitors.sensor_average(_stream(spark, data_dir, SOIL_MOISTURE), SOIL_MOISTURE)
    return _run_average(spark, agg, "soil_moisture_append", data_dir, "append")


def unmapped_device_feed(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Every valid reading from an unmapped sensor, appended once as it arrives."""
    feed = monitors.unmapped_feed(_stream(spark, data_dir, TEMPERATURE_HUMIDITY), _registry(spark, data_dir), now)
    path = table_at(job_dir(spark, "unmapped_device_feed", data_dir), "unmapped_device_feed")
    await_all([monitors.start_unmapped_feed(feed, path, trigger=None)])
    return spark.read.schema(READING_SCHEMA).parquet(path)


def sliding_message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per sliding one-minute window, each emitted once when closed."""
    counts = monitors.sliding_message_count(_stream(spark, data_dir, TEMPERATURE_HUMIDITY))
    path = table_at(job_dir(spark, "sliding_message_count", data_dir), "sliding_message_count")
    await_all([monitors.start_sliding_count(counts, path, trigger=None)])
    return spark.read.parquet(path)


def latest_sensor_state(spark: SparkSession, data_dir: str, now: Now = None) -> DataFrame:
    """Every sensor's zone and its last temperature, humidity, CO2 and soil moisture with their times."""
    path = table_at(job_dir(spark, "latest_sensor_state", data_dir), "latest_sensor_state")
    changes = latest.updates({kind: _stream(spark, data_dir, kind) for kind in KINDS}, now)
    await_all([latest.start_latest_state(changes, path, trigger=None)])
    return latest.read_latest_state(spark, path, _registry(spark, data_dir))


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three topics as one message stream of payload text and envelope time."""
    decoded = monitors.decoded_topics({kind.topic: _stream(spark, data_dir, kind) for kind in KINDS})
    path = table_at(job_dir(spark, "decode_envelope", data_dir), "decoded_messages")
    await_all([start_table_sink(decoded, path, None)])
    return spark.read.schema("topic STRING, value STRING, timestamp TIMESTAMP").parquet(path)


def monitor_all_streams(spark: SparkSession, data_dir: str, now: Now = None, refresh: str = "1 second") -> DataFrame:
    """Run the whole monitoring pipeline at once until every input is consumed.

    Landing, consolidation, JSON export, three averages and the unmapped feed
    run concurrently (``streaming.pipeline.start_monitoring``) on ``refresh``
    triggers; once writers and then their readers have drained, all stop and
    any failure is raised. Returns one row per stream with the rows in its
    output table.
    """
    tables = pipeline.MonitoringTables(job_dir(spark, "monitor_all_streams", data_dir))
    started = pipeline.start_monitoring(
        spark,
        _stream(spark, data_dir, TEMPERATURE_HUMIDITY),
        _stream(spark, data_dir, CO2),
        _stream(spark, data_dir, SOIL_MOISTURE),
        _registry(spark, data_dir),
        tables,
        pipeline.Cadence.every(refresh),
        now,
    )
    drain_and_stop([started[name] for name in pipeline.STREAM_ORDER])

    counts = [
        landing.read_raw(spark, tables.landing).select(F.lit("raw_temperature_humidity_zone").alias("stream")),
        landing.read_quarantine(spark, tables.landing).select(F.lit("quarantine").alias("stream")),
        consolidation.read_consolidated(spark, tables.merge).select(F.lit(MERGE_TABLE).alias("stream")),
        consolidation.read_json_export(spark, tables.export).select(F.lit(JSON_EXPORT).alias("stream")),
    ]
    for name in tables.outputs:
        mode = "append" if name == "unmapped_feed" else "complete"
        counts.append(_read_average(spark, tables.output(name), mode).select(F.lit(name).alias("stream")))
    union = counts[0]
    for frame in counts[1:]:
        union = union.unionByName(frame)
    return union.groupBy("stream").agg(F.count(F.lit(1)).alias("output_rows"))
