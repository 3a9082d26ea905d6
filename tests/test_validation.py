"""Validation rules on small hand-built messages, including JDK edge cases."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fieldpulse.kinds import CO2, SOIL_MOISTURE
from fieldpulse.operators import validation
from fieldpulse.sources.topics import MESSAGE_SCHEMA

NOW = "2025-06-01 00:00:00"
ENVELOPE = datetime.datetime(2024, 1, 1, 0, 0, 5)


def messages(spark, payloads, envelope=ENVELOPE):
    """Broker records around the given payloads, made up for the tests (some deliberately malformed)."""
    rows = [(0, i, None, p, envelope) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def first_errors(spark, payloads):
    df = validation.validate_readings(messages(spark, payloads), NOW)
    return [r["error_code"] for r in df.orderBy("msg_offset").collect()]


def utc(*args):
    return datetime.datetime(*args)


# Field checks -----------------------------------------------------------------


def test_field_count_check(spark):
    rows = validation.check_field_count(messages(spark, ["barn-7,18.25,61.5,2022-07-19 09:41:00", "barn-7,18.25,61.5"]))
    got = {r["value"]: (r["n_fields"], r["error_code"], r["error"]) for r in rows.collect()}
    assert got["barn-7,18.25,61.5,2022-07-19 09:41:00"] == (4, None, None)
    assert got["barn-7,18.25,61.5"] == (
        3,
        "format",
        "Invalid input format: 'barn-7,18.25,61.5'. Expected 4 fields but found 3.",
    )


@pytest.mark.parametrize(
    "payload,n",
    [("a,1,2,t,,", 4), ("a,1,2,", 3), (",,,", 0), ("", 1), ('"a,b",1,2,t', 5), (None, 0), ("a,1,2,t\r", 4)],
)
def test_field_count_follows_jdk_split(spark, payload, n):
    assert validation.check_field_count(messages(spark, [payload])).first()["n_fields"] == n


def test_sensor_id_check(spark):
    rows = validation.check_sensor_id(
        messages(spark, ["shed_07,1,2,t", "shed#07,1,2,t", "DEV-00-00001,1,2,t", "s\n,1,2,t", ",1,2,t", "é,1,2,t"])
    )
    got = {r["sensor_field"]: r["error_code"] for r in rows.collect()}
    assert got == {"shed_07": None, "shed#07": "sensor_id", "DEV-00-00001": None, "s\n": "sensor_id", "": "sensor_id", "é": "sensor_id"}
    bad = rows.where(F.col("sensor_field") == "shed#07").first()["error"]
    assert bad == "Invalid sensorId: 'shed#07'. Must be alphanumeric and can include '-' or '_'."


@pytest.mark.parametrize(
    "field,value",
    [
        ("18.25", 18.25),
        ("1e3", 1000.0),
        (".5", 0.5),
        ("5.", 5.0),
        ("+1", 1.0),
        (" 18.25 ", 18.25),
        ("1d", 1.0),
        ("1.5f", 1.5),
        ("0x1p3", 8.0),
        ("-Infinity", -math.inf),
        ("1e999", math.inf),
        ("NaN", math.nan),
        ("nan", None),
        ("inf", None),
        ("infinity", None),
        ("", None),
        ("-", None),
        ("1_000", None),
        ("warm", None),
    ],
)
def test_numbers_follow_java_literals(spark, field, value):
    row = validation.check_measurements(messages(spark, [f"s,{field},1,t"])).first()
    if value is None:
        assert row["temperature"] is None and row["error_code"] == "temperature"
        assert row["error"] == f"Invalid temperature: '{field}'. Must be a number."
    elif math.isnan(value):
        assert math.isnan(row["temperature"]) and row["error_code"] is None
    else:
        assert row["temperature"] == value and row["error_code"] is None


def test_humidity_checked_after_temperature(spark):
    rows = validation.check_measurements(messages(spark, ["s,18.25,damp,t", "s,x,-,t"])).orderBy("msg_offset").collect()
    assert [r["error_code"] for r in rows] == ["humidity", "temperature"]
    assert rows[0]["error"] == "Invalid humidity: 'damp'. Must be a number."


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2022-07-19 09:41:00", utc(2022, 7, 19, 9, 41)),
        ("2023-1-5 4:0:0", utc(2023, 1, 5, 4)),
        ("2023-02-30 00:00:00", utc(2023, 3, 2)),
        ("2022-07-19 25:61:61", utc(2022, 7, 20, 2, 2, 1)),
        ("2022-07-19 -1:00:00", utc(2022, 7, 18, 23)),
        ("2024-05-01 24:00:00", utc(2024, 5, 2)),
        ("2022-07-19 09:41:00.1234567", utc(2022, 7, 19, 9, 41, 0, 123456)),
        (" 2022-07-19 09:41:00.5\r", utc(2022, 7, 19, 9, 41, 0, 500000)),
        ("2022-07-19", None),
        ("2022-07-19 09:41", None),
        ("2022-07-19T09:41:00", None),
        ("2022-07-19 09:41:00Z", None),
        ("2022-07-19 09:41:00.", None),
        ("2022-07-19 09:41:00.1234567890", None),
        ("2023-13-01 00:00:00", None),
        ("2022-07-32 00:00:00", None),
        ("yesterday", None),
    ],
)
def test_device_time_follows_jdk_parsing(spark, text, expected):
    row = validation.check_timestamp_format(messages(spark, [f"s,1,2,{text}"])).first()
    assert row["device_time"] == expected
    if expected is None:
        assert row["error"] == f"Invalid timestamp: '{text}'. Must be a valid timestamp."


def test_device_time_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = validation.check_timestamp_format(messages(spark, ["s,1,2,2022-07-19 09:41:00"])).select(
            F.unix_micros("device_time").alias("us")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["us"] == 1658223660000000


@pytest.mark.parametrize(
    "text,fails",
    [
        ("2022-07-19 09:41:00", False),
        ("2950-01-31 00:00:00", True),
        ("1970-01-01 00:00:00", True),
        ("1970-01-01 00:00:00.0005", True),
        ("1970-01-01 00:00:00.001", False),
        ("2025-06-01 00:00:00", True),
        ("2025-05-31 23:59:59.999", False),
    ],
)
def test_timestamp_range(spark, text, fails):
    row = validation.check_timestamp_range(messages(spark, [f"s,1,2,{text}"]), NOW).first()
    assert (row["error_code"] == "timestamp_range") == fails
    if fails:
        assert row["error"] == f"Invalid timestamp: '{text}'. Must be within a valid range."


# Whole messages ----------------------------------------------------------------


def test_whole_messages_first_error_wins(spark):
    # Made up for the test: each message also breaks every rule after the one it is named for.
    broken = {
        "format": "barn 7,warm,damp",
        "sensor_id": "barn 7,warm,damp,noon",
        "temperature": "barn-7,warm,damp,noon",
        "humidity": "barn-7,-4.25,damp,noon",
        "timestamp_format": "barn-7,-4.25,81,noon",
        "timestamp_range": "barn-7,-4.25,81,2031-01-01 06:00:00",
    }
    assert first_errors(spark, [*broken.values(), "barn-7,-4.25,81,2024-02-29 06:00:00"]) == [*broken, None]


def test_valid_message_gives_typed_reading(spark):
    row = validation.validate_readings(messages(spark, ["barn-7,-4.25,81,2024-02-29 06:07:08.9"]), NOW).first()
    assert (row["sensorId"], row["temperature"], row["humidity"], row["timestamp"]) == ("barn-7", -4.25, 81.0, utc(2024, 2, 29, 6, 7, 8, 900000))
    assert row["envelope_time"] == ENVELOPE and row["error"] is None


def test_split_puts_each_message_on_one_side(spark):
    # Made up for the test.
    payloads = ["silo_a,7,60,2024-04-01 00:00:00", "silo_b,7,,2024-04-01 00:00:00", "silo_c,0x1p3,1e1,2024-04-01 00:00:00", "", "silo_d,7,60,1969-12-31 23:59:59"]
    checked = validation.validate_readings(messages(spark, payloads), NOW)
    valid, invalid = validation.split_valid(checked), validation.split_invalid(checked)
    assert {(r["sensorId"], r["temperature"], r["humidity"], r["zoneId"]) for r in valid.collect()} == {("silo_a", 7.0, 60.0, None), ("silo_c", 8.0, 10.0, None)}
    assert {(r["value"], r["error_code"]) for r in invalid.collect()} == {(payloads[1], "humidity"), (payloads[3], "format"), (payloads[4], "timestamp_range")}
    assert invalid.columns == ["msg_partition", "msg_offset", "value", "envelope_time", "error_code", "error"]


def test_validation_is_row_local(spark):
    good = "hut-2,1.5,33,2024-07-09 10:11:12"
    rows = validation.validate_readings(messages(spark, [good, "bad", good]), NOW).orderBy("msg_offset").collect()
    assert [r["sensorId"] for r in rows] == ["hut-2", None, "hut-2"]
    assert all((r["error_code"] is None) == (r["sensorId"] is not None) for r in rows)


# Strict ingest -------------------------------------------------------------------


def test_strict_temperature_humidity_ingest(spark):
    row = validation.parse_temperature_humidity(messages(spark, ["hut-2, 1.5 ,33d,2024-07-09 10:11:12.013"]), NOW).first()
    assert row.asDict() == {"sensorId": "hut-2", "temperature": 1.5, "humidity": 33.0, "timestamp": utc(2024, 7, 9, 10, 11, 12, 13000), "zoneId": None}


def test_strict_ingest_fails_with_the_error_text(spark):
    df = validation.parse_temperature_humidity(messages(spark, ["hut-2,1.5,33,2024-07-09 10:11:12", "hut:2,1,2,t"]), NOW)
    with pytest.raises(PySparkException, match="Invalid sensorId: 'hut:2'"):
        df.collect()


@pytest.mark.parametrize("kind,column", [(CO2, "co2Level"), (SOIL_MOISTURE, "soilMoisture")])
def test_strict_envelope_timed_ingest(spark, kind, column):
    envelope = utc(2024, 8, 3, 21, 40, 5)
    row = validation.parse_envelope_timed(messages(spark, ["!any id!,4.5e2,no time"], envelope), kind).first()
    assert row["sensorId"] == "!any id!" and row[column] == 450.0 and row["timestamp"] == envelope
    assert ("zoneId" in row.asDict()) == kind.zone_column


@pytest.mark.parametrize("payload", ["hut-2,450", "hut-2,high,t", None, "a,1,t,x"])
def test_strict_envelope_timed_ingest_fails(spark, payload):
    df = validation.parse_envelope_timed(messages(spark, ["ok,1.0,t", payload]), CO2)
    with pytest.raises(PySparkException):
        df.collect()


def test_envelope_timed_ingest_keeps_ids_unchecked(spark):
    rows = validation.parse_envelope_timed(messages(spark, [",1.0,n/a", "BAD!,NaN,-"]), SOIL_MOISTURE).collect()
    assert sorted(r["sensorId"] for r in rows) == ["", "BAD!"]


def test_validated_columns_and_error_codes(spark, sf001):
    from fieldpulse.plans import batch

    checked = batch.validated(spark, sf001, NOW)
    assert tuple(checked.columns) == validation.VALIDATED_COLUMNS
    codes = {r["error_code"] for r in checked.select("error_code").distinct().collect()}
    assert codes - {None} <= set(validation.ERROR_CODES)
