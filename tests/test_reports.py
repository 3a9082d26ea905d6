"""Zones, wire encoding, approximate reports and plan shape."""

from __future__ import annotations

import datetime
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from fieldpulse.operators import validation, zones
from fieldpulse.plans import batch
from fieldpulse.sources import wire
from fieldpulse.sources.tables import checkpoint_for, table_at
from fieldpulse.sources.topics import MESSAGE_SCHEMA

NOW = "2025-06-01 00:00:00"


def test_add_zone_exact_lookup(spark):
    # Made up for the test: ids that differ only by case, blanks or a prefix are different sensors.
    registry = spark.createDataFrame([("barn", "east field"), ("barn-1", "west field"), ("Hut", "yard")], "sensor_id string, zone_id string")
    expected = {"barn": "east field", "barn-1": "west field", "Hut": "yard", "hut": "unknown", "barn ": "unknown", "barn-": "unknown", "": "unknown", None: "unknown"}
    readings = spark.createDataFrame([(k, float(n)) for n, k in enumerate(expected)], "sensorId string, temperature double")
    zoned = zones.add_zone(readings, registry)
    assert zoned.columns == ["sensorId", "temperature", "zoneId"]
    assert {r["sensorId"]: r["zoneId"] for r in zoned.collect()} == expected


def test_null_zone_is_unknown_and_rows_are_kept(spark):
    registry = spark.createDataFrame([("a", None), ("b", "z")], "sensor_id string, zone_id string")
    readings = spark.createDataFrame([("a",), ("b",), ("b",)], "sensorId string")
    zoned = zones.add_zone(readings, registry)
    assert sorted((r["sensorId"], r["zoneId"]) for r in zoned.collect()) == [("a", "unknown"), ("b", "z"), ("b", "z")]


def test_table_and_checkpoint_paths():
    assert table_at("/farm/", "soil") == "/farm/soil"
    assert checkpoint_for(table_at("/farm/", "soil")) == "/farm/soil_chk"


def test_encoded_messages_validate_back_to_the_same_readings(spark, sf001):
    valid = validation.split_valid(batch.validated(spark, sf001, NOW))
    encoded = wire.encode_readings(valid)
    assert encoded.where(F.col("topic") != "temperature_humidity").count() == 0
    assert encoded.where(F.col("msg_key").isNull()).count() == 0
    as_messages = encoded.select(
        F.lit(0).alias("msg_partition"),
        F.lit(0).cast("bigint").alias("msg_offset"),
        "msg_key",
        "value",
        F.current_timestamp().alias("timestamp"),
    )
    back = validation.validate_readings(as_messages, NOW)
    assert back.where(F.col("error_code").isNotNull()).count() == 0
    original = valid.select("sensorId", "temperature", "humidity", "timestamp").exceptAll(
        back.select("sensorId", "temperature", "humidity", "timestamp")
    )
    assert original.count() == 0
    assert encoded.where(F.col("value").rlike(r"\.0$|\.\d*[1-9]$")).count() == encoded.count()


def test_encoding_renders_utc_and_java_numbers(spark):
    readings = spark.createDataFrame(
        [("s", 1.0e7, float("nan"), datetime.datetime(2024, 5, 1, 12, 0, 0)), ("s", 23.5, float("-inf"), datetime.datetime(2024, 5, 1, 12, 0, 0, 120000))],
        "sensorId string, temperature double, humidity double, timestamp timestamp",
    )
    assert sorted(r["value"] for r in wire.encode_readings(readings).collect()) == [
        "s,1.0E7,NaN,2024-05-01 12:00:00.0",
        "s,23.5,-Infinity,2024-05-01 12:00:00.12",
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_active_sensors_within_ten_percent(spark, sf001, sf01, folder):
    data_dir = {"sf0.01": sf001, "sf0.1": sf01}[folder]
    exact = batch.active_sensors_by_zone(spark, data_dir, NOW)
    approx = batch.approx_active_sensors_by_zone(spark, data_dir, NOW)
    joined = exact.join(approx, ["windowStart", "zoneId"], "full_outer")
    assert joined.where(F.col("active_sensors").isNull() | F.col("approx_active_sensors").isNull()).count() == 0
    out_of_bounds = joined.where(
        (F.col("approx_active_sensors") < F.floor(F.col("active_sensors") * 0.9))
        | (F.col("approx_active_sensors") > F.ceil(F.col("active_sensors") * 1.1))
        | (F.col("approx_active_sensors") < 1)
    )
    assert out_of_bounds.count() == 0


def test_delay_percentiles_are_within_rank_tolerance(spark, sf001):
    result = {r["zoneId"]: r for r in batch.arrival_delay_percentiles(spark, sf001, NOW).collect()}
    delays = (
        batch.zoned_readings(spark, sf001, NOW)
        .select("zoneId", ((F.unix_micros("envelope_time") - F.unix_micros("timestamp")) / 1000.0).alias("d"))
        .toPandas()
    )
    for zone, group in delays.groupby("zoneId"):
        values = sorted(group["d"])
        n = len(values)
        row = result[zone]
        assert row["reading_count"] == n
        for q, name in ((50, "p50_delay_ms"), (90, "p90_delay_ms"), (99, "p99_delay_ms")):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks, f"{zone} {name} is not a delay of the zone"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_validation_plan_splits_once_and_stays_in_the_jvm(spark, sf001):
    df = batch.split_invalid_readings(spark, sf001, NOW)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(regexp_replace(value") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Generate" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = batch.tumbling_event_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<timestamp:timestamp>" in plan or "ReadSchema: struct<msg_partition:int,msg_offset:bigint,timestamp:timestamp>" in plan
    zoned = batch.add_zone(spark, sf001, NOW)._jdf.queryExecution().executedPlan().toString()
    assert "msg_key" not in zoned.split("FileScan")[1].split("\n")[0]
    assert "BroadcastHashJoin" in zoned


def test_window_alignment_matches_duckdb_for_weeks(spark):
    ts = datetime.datetime(2024, 5, 3, 10)
    df = spark.createDataFrame([(ts,)], "t timestamp").select(F.window("t", "7 days").start.alias("s"))
    duck = duckdb.sql("select time_bucket(INTERVAL '7 days', TIMESTAMP '2024-05-03 10:00', TIMESTAMP '1970-01-01')").fetchall()[0][0]
    assert df.first()["s"] == duck == datetime.datetime(2024, 5, 2)


def test_messages_schema_is_fixed():
    assert [f.name for f in MESSAGE_SCHEMA.fields] == ["msg_partition", "msg_offset", "msg_key", "value", "timestamp"]


def test_zone_join_without_broadcast_gives_the_same_rows(spark, sf001):
    valid = validation.valid_readings(batch.th_messages(spark, sf001), NOW).select("sensorId", "temperature", "humidity", "timestamp")
    registry = batch.registry(spark, sf001)
    zoned = lambda: zones.add_zone(valid, registry)
    rows = lambda df: sorted(map(repr, df.collect()))  # as text, since NaN isn't equal to itself
    broadcast = rows(zoned())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = zoned()
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        assert rows(shuffled) == broadcast
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_under_partitioned_scans_are_spread(spark, sf001, scratch):
    import os

    from fieldpulse.sources.topics import read_messages

    cores = spark.sparkContext.defaultParallelism
    single = read_messages(spark, os.path.join(sf001, "th_messages.parquet"))
    assert single.rdd.getNumPartitions() == cores
    folder = os.path.join(scratch, "many")
    spark.read.parquet(os.path.join(sf001, "th_messages.parquet")).repartition(4 * cores).write.parquet(folder)
    many = read_messages(spark, folder)
    assert "RoundRobinPartitioning" not in many._jdf.queryExecution().executedPlan().toString()
    assert many.count() == single.count()


def test_stuck_sensors_flag_only_repeated_values(spark):
    from fieldpulse.operators.quality import stuck_sensors

    # Made-up readings: "flat" repeats one value five times in an hour, "live" varies.
    base = datetime.datetime(2024, 5, 1, 10)
    rows = [("flat", 20.0, 50.0, base + datetime.timedelta(minutes=i)) for i in range(5)]
    rows += [("live", 20.0 + i, 50.0, base + datetime.timedelta(minutes=i)) for i in range(5)]
    rows += [("few", 1.0, 1.0, base + datetime.timedelta(minutes=i)) for i in range(4)]
    df = spark.createDataFrame(rows, "sensorId string, temperature double, humidity double, timestamp timestamp")
    got = [(r["sensorId"], r["reading_count"], r["temperature"]) for r in stuck_sensors(df).collect()]
    assert got == [("flat", 5, 20.0)]


def _at(text):
    return datetime.datetime.fromisoformat(f"2024-05-01 {text}")


def test_a_silent_zone_has_a_row_for_every_hour(spark):
    # Made-up registry and readings: the barn is silent from 11:00, the yard always.
    registry = spark.createDataFrame([("a", "barn"), ("b", "barn"), ("c", "yard"), ("d", None)], "sensor_id string, zone_id string")
    active = spark.createDataFrame([(_at("10:00"), _at("11:00"), "barn", 1)], "windowStart timestamp, windowEnd timestamp, zoneId string, active_sensors long")
    messages = spark.createDataFrame([(_at("10:15"),), (_at("12:05"),), (None,)], "timestamp timestamp")
    got = {(r["windowStart"].hour, r["zoneId"]): (r["registered_sensors"], r["active_sensors"], r["coverage"]) for r in zones.reporting_coverage(active, registry, messages).collect()}
    assert got == {
        (10, "barn"): (2, 1, 0.5),
        (11, "barn"): (2, 0, 0.0),
        (12, "barn"): (2, 0, 0.0),
        (10, "yard"): (1, 0, 0.0),
        (11, "yard"): (1, 0, 0.0),
        (12, "yard"): (1, 0, 0.0),
    }


def test_a_sensor_that_never_returns_is_still_silent(spark):
    from fieldpulse.operators.quality import reporting_gaps

    # Made-up readings up to 11:00: "back" returns after a gap, "lost" doesn't, "well" has no gap.
    times = {"back": ["10:00:30", "10:20:00", "10:59:00"], "lost": ["10:00:00", "10:05:10"], "well": ["10:55:00"]}
    readings = spark.createDataFrame([(k, _at(t)) for k, ts in times.items() for t in ts], "sensorId string, timestamp timestamp")
    messages = spark.createDataFrame([(_at("11:00:20"),)], "timestamp timestamp")
    got = sorted(tuple(r[c] for c in ("sensorId", "gap_start", "gap_end", "still_silent", "silent_minutes")) for r in reporting_gaps(readings, messages).collect())
    assert got == [
        ("back", _at("10:01"), _at("10:20"), False, 19),
        ("back", _at("10:21"), _at("10:59"), False, 38),
        ("lost", _at("10:06"), _at("11:01"), True, 55),
    ]


def test_clock_drift_of_one_sensor(spark):
    from fieldpulse.operators.latency import delay_by_sensor_day, with_delay

    # Made-up readings that arrive 1, 2 and 3 seconds after the device's time.
    rows = [("s", _at("10:00:00"), _at(f"10:00:0{k}")) for k in (1, 2, 3)]
    readings = spark.createDataFrame(rows, "sensorId string, timestamp timestamp, envelope_time timestamp")
    assert [tuple(r) for r in delay_by_sensor_day(with_delay(readings)).collect()] == [("s", datetime.date(2024, 5, 1), 3, 2000.0, 1000.0, 1000.0, 3000.0)]


def test_means_with_nan_and_opposite_infinities_are_nan(spark):
    from fieldpulse.operators.aggregates import windowed_mean

    # Made-up readings with values that are not finite.
    inf = math.inf
    values = {"nan": [1.0, math.nan], "both": [inf, -inf], "up": [inf, 1.0], "plain": [1.0, 2.0]}
    rows = [(k, v, _at("10:00")) for k, vs in values.items() for v in vs]
    readings = spark.createDataFrame(rows, "zoneId string, temperature double, timestamp timestamp")
    got = {r["zoneId"]: r["avg_temperature"] for r in windowed_mean(readings, "temperature", ["zoneId"]).collect()}
    assert math.isnan(got["nan"]) and math.isnan(got["both"])
    assert (got["up"], got["plain"]) == (inf, 1.5)


def test_co2_and_soil_messages_parse_back(spark):
    from fieldpulse.kinds import CO2, SOIL_MOISTURE

    # Made-up readings.
    for kind in (CO2, SOIL_MOISTURE):
        measure = kind.measures[0]
        readings = spark.createDataFrame([("s1", 412.5, _at("10:00")), ("s2", 1e7, _at("10:01"))], f"sensorId string, {measure} double, timestamp timestamp")
        messages = wire.encode_readings(readings, kind)
        assert {r["topic"] for r in messages.collect()} == {kind.topic}
        back = validation.parse_envelope_timed(messages.withColumn("timestamp", F.current_timestamp()), kind)
        assert sorted((r["sensorId"], r[measure]) for r in back.collect()) == [("s1", 412.5), ("s2", 1e7)]


def test_only_repeated_payloads_are_grouped_by_text(spark):
    from fieldpulse.operators.quality import resent_payloads

    # Made-up records: "x" is sent twice, "y" is one record copied, "z" occurs once.
    rows = [("t", "x", 0, 1), ("t", "x", 0, 2), ("t", "y", 0, 3), ("t", "y", 0, 3), ("t", "z", 1, 1), ("t", None, 1, 2), ("u", "z", 1, 1)]
    labelled = spark.createDataFrame([(*r, _at("10:00")) for r in rows], "topic string, value string, msg_partition int, msg_offset long, timestamp timestamp")
    assert [(r["topic"], r["value"], r["records"]) for r in resent_payloads(labelled).collect()] == [("t", "x", 2)]
