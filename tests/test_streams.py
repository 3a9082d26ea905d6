"""Streaming jobs equal their batch counterparts, and reruns add nothing."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fieldpulse.operators.aggregates import tumbling_count
from fieldpulse.plans import batch, streams
from fieldpulse.sources.tables import job_dir, read_table_stream
from fieldpulse.sources.topics import MESSAGE_SCHEMA
from fieldpulse.streaming.sinks import await_all, read_latest_snapshot, start_table_sink
from tests.compare import mismatches, spark_rows

NOW = "2025-06-01 00:00:00"


def _same(left, right):
    problems = mismatches(spark_rows(left), spark_rows(right))
    assert not problems, "\n".join(problems)


@pytest.fixture(scope="module")
def landed(spark, sf001):
    raw = streams.land_raw_readings(spark, sf001, now=NOW)
    return raw


def test_landing_equals_add_zone(spark, sf001, landed):
    _same(landed, batch.add_zone(spark, sf001, now=NOW))


def test_landing_rerun_adds_nothing(spark, sf001, landed):
    before = landed.count()
    again = streams.land_raw_readings(spark, sf001, now=NOW)
    assert again.count() == before


def test_backfill_equals_stream_and_is_idempotent(spark, sf001):
    first = streams.backfill_raw_readings(spark, sf001, now=NOW)
    n = first.count()
    second = streams.backfill_raw_readings(spark, sf001, now=NOW)
    assert second.count() == n
    _same(second, batch.add_zone(spark, sf001, now=NOW))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_consolidation_and_export_keep_every_row(spark, sf001, odd, folder):
    data_dir = {"sf0.01": sf001, "odd": odd}[folder]
    exported = streams.export_readings_json(spark, data_dir, now=NOW)
    _same(exported, batch.add_zone(spark, data_dir, now=NOW))


def test_json_export_writes_utc_offsets_with_microseconds(spark, sf001):
    streams.export_readings_json(spark, sf001, now=NOW)
    export = os.path.join(job_dir(spark, "export_readings_json", sf001), "temperature_humidity_zone_json")
    lines = spark.read.text(export).limit(50).collect()
    assert lines and all('"timestamp":"' in r["value"] and r["value"].split('"timestamp":"')[1][26:32] == "+00:00" for r in lines)


def test_consolidated_table_is_partitioned_by_zone_and_sensor(spark, sf001):
    merged = streams.consolidate_readings(spark, sf001, now=NOW)
    _same(merged, batch.add_zone(spark, sf001, now=NOW))
    files = merged.inputFiles()
    assert files and all("/zoneId=" in f and "/sensorId=" in f for f in files)


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        ("zone_temperature_monitor", "avg_temperature_by_zone"),
        ("co2_sensor_monitor", "avg_co2_by_sensor"),
        ("soil_moisture_monitor", "avg_soil_moisture_by_sensor"),
        ("unmapped_device_feed", "unknown_zone_readings"),
    ],
)
def test_complete_streams_equal_batch(spark, sf001, stream_job, batch_job):
    kwargs = {"now": NOW} if batch_job in ("avg_temperature_by_zone", "unknown_zone_readings") else {}
    streamed = getattr(streams, stream_job)(spark, sf001, **kwargs)
    expected = getattr(batch, batch_job)(spark, sf001, **kwargs)
    _same(streamed.select(*expected.columns), expected)


@pytest.mark.parametrize(
    "stream_job,batch_job,time_table,delay",
    [
        ("zone_temperature_append", "avg_temperature_by_zone", "device", 60),
        ("co2_sensor_append", "avg_co2_by_sensor", "co2", 60),
        ("soil_moisture_append", "avg_soil_moisture_by_sensor", "soil", 60),
        ("sliding_message_count", "sliding_event_count", "event", 10),
        ("zone_humidity_append", "avg_humidity_by_zone", "device", 60),
    ],
)
def test_append_streams_emit_closed_windows(spark, sf001, stream_job, batch_job, time_table, delay):
    kwargs = {"now": NOW} if stream_job in ("zone_temperature_append", "zone_humidity_append") else {}
    streamed = getattr(streams, stream_job)(spark, sf001, **kwargs)
    expected = getattr(batch, batch_job)(spark, sf001, **kwargs)
    if time_table == "device":
        latest = batch.known_zone_readings(spark, sf001, now=NOW).agg(F.max("timestamp")).first()[0]
    elif time_table == "event":
        latest = batch.shift_event_time(spark, sf001).agg(F.max("eventTime")).first()[0]
    else:
        kind = {"co2": batch.parse_co2, "soil": batch.parse_soil_moisture}[time_table]
        latest = kind(spark, sf001).agg(F.max("timestamp")).first()[0]
    latest = latest.replace(microsecond=latest.microsecond // 1000 * 1000)
    cutoff = latest - datetime.timedelta(seconds=delay)
    closed = expected.where(F.col("windowEnd") <= F.lit(cutoff))
    _same(streamed.select(*expected.columns), closed)


def test_decode_envelope_keeps_every_record(spark, sf001):
    decoded = streams.decode_envelope(spark, sf001)
    total = sum(spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).count() for t in ("th_messages", "co2_messages", "soil_messages"))
    assert decoded.count() == total
    assert decoded.where(F.col("value").isNull()).count() == spark.read.parquet(os.path.join(sf001, "th_messages.parquet")).where(
        F.col("value").isNull()
    ).count()


def test_all_monitors_run_together(spark, sf0001):
    summary = {r["stream"]: r["output_rows"] for r in streams.monitor_all_streams(spark, sf0001, now=NOW).collect()}
    landed = batch.add_zone(spark, sf0001, now=NOW).count()
    assert summary["raw_temperature_humidity_zone"] == landed
    assert summary["temperature_humidity_zone_merge"] == landed
    assert summary["temperature_humidity_zone_json"] == landed
    assert summary["quarantine"] == batch.split_invalid_readings(spark, sf0001, now=NOW).count()
    assert summary["zone_temperature"] == batch.avg_temperature_by_zone(spark, sf0001, now=NOW).count()
    assert summary["unmapped_feed"] == batch.unknown_zone_readings(spark, sf0001, now=NOW).count()


def _late_data_files(spark, folder):
    """Five files, each a micro-batch, two of them late (made up for the test)."""
    times = [["00:00:10", "00:00:20"], ["00:05:00"], ["00:00:30"], ["00:05:10"], ["00:00:40"]]
    for i, batch_times in enumerate(times):
        rows = [
            (0, i * 10 + j, "s1", f"s1,1.0,2.0,2024-01-01 {t}", datetime.datetime(2024, 1, 1, 0, 10))
            for j, t in enumerate(batch_times)
        ]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        os.utime(os.path.join(folder, f"part{i}"), (1_700_000_000 + i, 1_700_000_000 + i))


def test_snapshots_reuse_their_slots_and_unfinished_ones_are_skipped(spark, scratch):
    from fieldpulse.streaming.sinks import SNAPSHOTS_KEPT, snapshot_writer

    path = os.path.join(scratch, "snap")
    write = snapshot_writer(path)
    for batch_id in range(10):
        write(spark.range(batch_id + 1).toDF("n"), batch_id)
    assert read_latest_snapshot(spark, path).count() == 10
    assert read_latest_snapshot(spark, path).columns == ["n"]
    assert spark.read.parquet(path).select("run", "slot").distinct().count() == SNAPSHOTS_KEPT
    # A writer that died on batch 10 left files but no success marker; then the batch is retried.
    spark.range(7).selectExpr("id as n", "10L as batch_id").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/run=died/slot=1")
    assert read_latest_snapshot(spark, path).count() == 10
    snapshot_writer(path)(spark.range(5).toDF("n"), 10)
    assert read_latest_snapshot(spark, path).count() == 5


def test_late_rows_report_counts_what_the_stream_dropped(spark, scratch):
    source = os.path.join(scratch, "src")
    _late_data_files(spark, source)
    spark.createDataFrame([("s1", "z1")], "sensor_id string, zone_id string").write.parquet(os.path.join(scratch, "sensor_zones.parquet"))
    late = streams.late_rows_dropped(spark, scratch, source + "/part*", os.path.join(scratch, "out"), NOW).collect()
    assert [(r["windowStart"].strftime("%H:%M"), r["zoneId"], r["reading_count"], r["dropped_count"]) for r in late] == [("00:00", "z1", 4, 1)]


def _made_up_feed(spark, folder, payloads, files=1):
    """Write made-up messages as a topic dump; returns its path."""
    when = datetime.datetime(2024, 1, 1, 0, 0, 1)
    rows = [(0, i, "s1", v, when) for i, v in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(files).write.parquet(folder)
    return folder


def test_console_sink_prints_each_batch(spark, scratch):
    from fieldpulse.streaming.sinks import start_console_sink

    source = os.path.join(scratch, "src")
    # A made-up message for the test.
    spark.createDataFrame([(0, 1, "s1", "s1,1.0,2.0,2024-01-01 00:00:00", datetime.datetime(2024, 1, 1))], MESSAGE_SCHEMA).write.parquet(source)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(source)
    query = start_console_sink(stream.select("value"), trigger=None)
    await_all([query])
    assert sum(p["numInputRows"] for p in query.recentProgress) == 1


def test_many_small_files_make_one_micro_batch(spark, scratch):
    spark.range(0, 1_001, 1, 1_001).write.parquet(f"{scratch}/small")
    query = start_table_sink(read_table_stream(spark, f"{scratch}/small", StructType([StructField("id", LongType())])), f"{scratch}/out", None)
    await_all([query])
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [1_001]
