"""Validation of sensor messages.

``validate_readings`` gives each temperature/humidity message a typed reading
or its first error. The checks run in a fixed order and the first failure
wins:

- ``format``: ``Invalid input format: '<message>'. Expected 4 fields but found <n>.``
- ``sensor_id``: ``Invalid sensorId: '<field>'. Must be alphanumeric and can include '-' or '_'.``
- ``temperature``: ``Invalid temperature: '<field>'. Must be a number.``
- ``humidity``: ``Invalid humidity: '<field>'. Must be a number.``
- ``timestamp_format``: ``Invalid timestamp: '<field>'. Must be a valid timestamp.``
- ``timestamp_range``: ``Invalid timestamp: '<field>'. Must be within a valid range.``

Each check is also available alone (``check_*``) for data-quality reports.

Plan shape: the payload is split once, and every check reads the split
fields. The validated rows end in a one-row generator (``inline`` of a
one-element array), which Catalyst cannot push filters through; without it a
later filter on ``error_code`` is rewritten below the parsing projections and
copies the whole parse into the filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.payload import (
    SENSOR_ID,
    device_time_from_parts,
    device_time_parts,
    field_count,
    in_valid_range,
    java_number,
    payload_fields,
    strip_edges,
    utc_instant,
)
from fieldpulse.kinds import SensorKind

FORMAT = "format"
SENSOR_ID_ERROR = "sensor_id"
TEMPERATURE = "temperature"
HUMIDITY = "humidity"
TIMESTAMP_FORMAT = "timestamp_format"
TIMESTAMP_RANGE = "timestamp_range"

ERROR_CODES = (FORMAT, SENSOR_ID_ERROR, TEMPERATURE, HUMIDITY, TIMESTAMP_FORMAT, TIMESTAMP_RANGE)

VALIDATED_COLUMNS = (
    "msg_partition",
    "msg_offset",
    "value",
    "envelope_time",
    "sensorId",
    "temperature",
    "humidity",
    "timestamp",
    "error_code",
    "error",
)


def _quoted(field: Column) -> Column:
    return F.concat(F.lit("'"), F.coalesce(field, F.lit("null")), F.lit("'"))


def format_error(value: Column, n_fields: Column, expected: int = 4) -> Column:
    """Message of a field-count failure, quoting the whole payload."""
    return F.concat(
        F.lit("Invalid input format: "),
        _quoted(value),
        F.lit(f". Expected {expected} fields but found "),
        n_fields.cast("string"),
        F.lit("."),
    )


def sensor_id_error(field: Column) -> Column:
    return F.concat(F.lit("Invalid sensorId: "), _quoted(field), F.lit(". Must be alphanumeric and can include '-' or '_'."))


def number_error(name: str, field: Column) -> Column:
    return F.concat(F.lit(f"Invalid {name}: "), _quoted(field), F.lit(". Must be a number."))


def timestamp_format_error(field: Column) -> Column:
    return F.concat(F.lit("Invalid timestamp: "), _quoted(field), F.lit(". Must be a valid timestamp."))


def timestamp_range_error(field: Column) -> Column:
    return F.concat(F.lit("Invalid timestamp: "), _quoted(field), F.lit(". Must be within a valid range."))


def now_column(now: str | datetime | Column | None) -> Column:
    """The instant that bounds device times in range checks.

    ``None`` means the current time; a string such as ``"2025-06-01 00:00:00"``
    or a naive datetime is read as UTC; a Column is used as is.
    """
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    return utc_instant(now)


def split_payload(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each payload once: ``n_fields`` and fields ``f1`` to ``f4``.

    ``keep`` names extra message columns to carry along (``msg_key``).
    """
    base = messages.select(
        "msg_partition",
        "msg_offset",
        *keep,
        "value",
        F.col("timestamp").alias("envelope_time"),
        payload_fields(F.col("value")).alias("_fields"),
    )
    fields = F.col("_fields")
    return base.select(
        *[c for c in base.columns if c != "_fields"],
        field_count(F.col("value"), fields).alias("n_fields"),
        *[F.get(fields, i).alias(f"f{i + 1}") for i in range(4)],
    )


def _parse_fields(split: DataFrame, now: Column) -> DataFrame:
    """Add every check's outcome to split payloads; the parse runs once per row."""
    stripped = split.select(
        "*",
        strip_edges(F.col("f2")).alias("_t"),
        strip_edges(F.col("f3")).alias("_h"),
        strip_edges(F.col("f4")).alias("_ts"),
    )
    parsed = stripped.select(
        *[c for c in stripped.columns if c not in ("_t", "_h", "_ts")],
        F.coalesce(F.col("f1").rlike(SENSOR_ID), F.lit(False)).alias("id_ok"),
        java_number(F.col("_t")).alias("temperature"),
        java_number(F.col("_h")).alias("humidity"),
        device_time_parts(F.col("_ts")).alias("_time_parts"),
    )
    timed = parsed.select(
        *[c for c in parsed.columns if c != "_time_parts"],
        device_time_from_parts(F.col("_time_parts")).alias("device_time"),
    )
    return timed.select("*", F.coalesce(in_valid_range(F.col("device_time"), now), F.lit(False)).alias("range_ok"))


def _first_error(parsed: DataFrame) -> DataFrame:
    is_format = F.col("value").isNull() | (F.col("n_fields") != 4)
    code = (
        F.when(is_format, F.lit(FORMAT))
        .when(~F.col("id_ok"), F.lit(SENSOR_ID_ERROR))
        .when(F.col("temperature").isNull(), F.lit(TEMPERATURE))
        .when(F.col("humidity").isNull(), F.lit(HUMIDITY))
        .when(F.col("device_time").isNull(), F.lit(TIMESTAMP_FORMAT))
        .when(~F.col("range_ok"), F.lit(TIMESTAMP_RANGE))
    )
    message = (
        F.when(is_format, format_error(F.col("value"), F.col("n_fields")))
        .when(~F.col("id_ok"), sensor_id_error(F.col("f1")))
        .when(F.col("temperature").isNull(), number_error("temperature", F.col("f2")))
        .when(F.col("humidity").isNull(), number_error("humidity", F.col("f3")))
        .when(F.col("device_time").isNull(), timestamp_format_error(F.col("f4")))
        .when(~F.col("range_ok"), timestamp_range_error(F.col("f4")))
    )
    return parsed.select("*", code.alias("error_code"), message.alias("error"))


def filter_barrier(df: DataFrame) -> DataFrame:
    """Stop Catalyst from pushing later filters below this point.

    A filter on a generator's output cannot move below the generator, so a
    one-element ``inline`` keeps costly projections from being copied into
    downstream predicates. It adds no shuffle and keeps whole-stage codegen.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _checked(messages: DataFrame, now: str | datetime | Column | None, keep: Sequence[str]) -> DataFrame:
    """Validation outcome per message, before the barrier (all columns)."""
    checked = _first_error(_parse_fields(split_payload(messages, keep), now_column(now)))
    valid = F.col("error_code").isNull()
    return checked.select(
        "msg_partition",
        "msg_offset",
        *keep,
        "value",
        "envelope_time",
        F.when(valid, F.col("f1")).alias("sensorId"),
        F.when(valid, F.col("temperature")).alias("temperature"),
        F.when(valid, F.col("humidity")).alias("humidity"),
        F.when(valid, F.col("device_time")).alias("timestamp"),
        "error_code",
        "error",
    )


def validate_readings(messages: DataFrame, now: str | datetime | Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Each temperature/humidity message with a typed reading or its first error.

    One row per input row, repeats included. Valid rows carry ``sensorId``,
    ``temperature``, ``humidity`` and ``timestamp`` (device time) with null
    ``error_code`` and ``error``; invalid rows carry the error and nulls.
    ``now`` bounds device times (default: the current time). ``keep`` carries
    extra message columns (``msg_key``) after ``msg_offset``.
    """
    return filter_barrier(_checked(messages, now, keep))


def split_valid(validated: DataFrame) -> DataFrame:
    """Typed readings of the messages that passed, with a null ``zoneId``."""
    return validated.where(F.col("error_code").isNull()).select(
        "sensorId",
        "temperature",
        "humidity",
        "timestamp",
        F.lit(None).cast("string").alias("zoneId"),
    )


def split_invalid(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Messages that failed, with the raw payload, envelope time and reason."""
    return validated.where(F.col("error_code").isNotNull()).select(
        "msg_partition", "msg_offset", *keep, "value", "envelope_time", "error_code", "error"
    )


def valid_readings(messages: DataFrame, now: str | datetime | Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The passing messages' readings plus envelope time and any ``keep`` columns.

    Only these columns pass the barrier, so the payload text is not carried
    and error messages are never built.
    """
    columns = ["msg_partition", "msg_offset", *keep, "envelope_time", "sensorId", "temperature", "humidity", "timestamp"]
    checked = filter_barrier(_checked(messages, now, keep).select(*columns, "error_code"))
    return checked.where(F.col("error_code").isNull()).select(*columns)


def invalid_messages(messages: DataFrame, now: str | datetime | Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The failing messages with payload, envelope time and reason (as ``split_invalid``).

    Only these columns pass the barrier, so typed readings are not carried.
    """
    columns = ["msg_partition", "msg_offset", *keep, "value", "envelope_time", "error_code", "error"]
    checked = filter_barrier(_checked(messages, now, keep).select(*columns))
    return checked.where(F.col("error_code").isNotNull())


def fail_on_error(df: DataFrame, error: Column) -> DataFrame:
    """Fail the job on the first row whose ``error`` is not null.

    The assertion sits in a filter so it cannot be pruned away; its message is
    the row's error text. ``OR`` evaluates left to right, so the error is
    raised only for rows that have one.
    """
    return df.where(error.isNull() | F.raise_error(error).isNull())


def parse_temperature_humidity(messages: DataFrame, now: str | datetime | Column | None = None) -> DataFrame:
    """Strict ingest: typed readings, or a failed job naming an invalid row."""
    validated = validate_readings(messages, now)
    checked = fail_on_error(validated, F.col("error"))
    return checked.select("sensorId", "temperature", "humidity", "timestamp", F.lit(None).cast("string").alias("zoneId"))


def parse_envelope_timed(messages: DataFrame, kind: SensorKind, keep: Sequence[str] = ()) -> DataFrame:
    """Strict ingest for kinds stamped with the envelope time (CO2, soil).

    Every payload must be non-null, have ``kind.n_fields`` fields and numeric
    measurements (same number rule as temperature); otherwise the job fails.
    The id is taken as sent, unchecked, and the payload's time is ignored. ``keep``
    carries further message columns along, after the others.
    """
    expected = kind.n_fields
    split = messages.select(
        "value",
        "timestamp",
        *keep,
        payload_fields(F.col("value")).alias("_fields"),
    )
    fields = F.col("_fields")
    counted = split.select(
        "value",
        "timestamp",
        *keep,
        field_count(F.col("value"), fields).alias("n_fields"),
        F.get(fields, 0).alias("sensorId"),
        *[F.get(fields, i + 1).alias(f"_m{i}") for i in range(len(kind.measures))],
    )
    numbers = counted.select(
        "value",
        "timestamp",
        *keep,
        "n_fields",
        "sensorId",
        *[java_number(strip_edges(F.col(f"_m{i}"))).alias(m) for i, m in enumerate(kind.measures)],
        *[F.col(f"_m{i}") for i in range(len(kind.measures))],
    )
    bad_count = F.col("value").isNull() | (F.col("n_fields") != expected)
    error = F.when(bad_count, format_error(F.col("value"), F.col("n_fields"), expected))
    for i, measure in enumerate(kind.measures):
        error = error.when(F.col(measure).isNull(), number_error(measure, F.col(f"_m{i}")))
    checked = fail_on_error(filter_barrier(numbers.select("*", error.alias("_error"))), F.col("_error"))
    columns = [F.col("sensorId"), *[F.col(m) for m in kind.measures], F.col("timestamp")]
    if kind.zone_column:
        columns.append(F.lit(None).cast("string").alias("zoneId"))
    return checked.select(*columns, *keep)


def check_field_count(messages: DataFrame) -> DataFrame:
    """Every payload's field count, flagging those without exactly four."""
    split = split_payload(messages)
    bad = F.col("value").isNull() | (F.col("n_fields") != 4)
    return split.select(
        "msg_partition",
        "msg_offset",
        "value",
        "n_fields",
        F.when(bad, F.lit(FORMAT)).alias("error_code"),
        F.when(bad, format_error(F.col("value"), F.col("n_fields"))).alias("error"),
    )


def _four_field(messages: DataFrame) -> DataFrame:
    split = split_payload(messages)
    return filter_barrier(split).where(F.col("value").isNotNull() & (F.col("n_fields") == 4))


def check_sensor_id(messages: DataFrame) -> DataFrame:
    """The id field of four-field payloads against the allowed characters."""
    rows = _four_field(messages)
    bad = ~F.coalesce(F.col("f1").rlike(SENSOR_ID), F.lit(False))
    return rows.select(
        "msg_partition",
        "msg_offset",
        F.col("f1").alias("sensor_field"),
        F.when(bad, F.lit(SENSOR_ID_ERROR)).alias("error_code"),
        F.when(bad, sensor_id_error(F.col("f1"))).alias("error"),
    )


def check_measurements(messages: DataFrame) -> DataFrame:
    """Temperature and humidity of four-field payloads as numbers."""
    rows = _four_field(messages).select(
        "msg_partition",
        "msg_offset",
        "f2",
        "f3",
        java_number(strip_edges(F.col("f2"))).alias("temperature"),
        java_number(strip_edges(F.col("f3"))).alias("humidity"),
    )
    code = F.when(F.col("temperature").isNull(), F.lit(TEMPERATURE)).when(F.col("humidity").isNull(), F.lit(HUMIDITY))
    message = F.when(F.col("temperature").isNull(), number_error("temperature", F.col("f2"))).when(
        F.col("humidity").isNull(), number_error("humidity", F.col("f3"))
    )
    return rows.select("msg_partition", "msg_offset", "temperature", "humidity", code.alias("error_code"), message.alias("error"))


def _timestamps(messages: DataFrame) -> DataFrame:
    parts = _four_field(messages).select("msg_partition", "msg_offset", "f4", device_time_parts(strip_edges(F.col("f4"))).alias("_parts"))
    return parts.select("msg_partition", "msg_offset", "f4", device_time_from_parts(F.col("_parts")).alias("device_time"))


def check_timestamp_format(messages: DataFrame) -> DataFrame:
    """Device times of four-field payloads, flagging unparseable ones."""
    rows = _timestamps(messages)
    bad = F.col("device_time").isNull()
    return rows.select(
        "msg_partition",
        "msg_offset",
        "device_time",
        F.when(bad, F.lit(TIMESTAMP_FORMAT)).alias("error_code"),
        F.when(bad, timestamp_format_error(F.col("f4"))).alias("error"),
    )


def check_timestamp_range(messages: DataFrame, now: str | datetime | Column | None = None) -> DataFrame:
    """Parsed device times that are not strictly between the epoch and ``now``."""
    rows = filter_barrier(_timestamps(messages)).where(F.col("device_time").isNotNull())
    bad = ~in_valid_range(F.col("device_time"), now_column(now))
    return rows.select(
        "msg_partition",
        "msg_offset",
        "device_time",
        F.when(bad, F.lit(TIMESTAMP_RANGE)).alias("error_code"),
        F.when(bad, timestamp_range_error(F.col("f4"))).alias("error"),
    )
