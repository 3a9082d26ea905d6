"""Column expressions for comma-separated sensor payloads.

Payload rules are those of the JDK functions the device software uses to
write and read messages (``String.split``, ``Double.parseDouble``,
``Timestamp.valueOf``). Spark's nearest built-ins differ from them at the
edges, so each rule below is stated as a regular expression plus built-in
arithmetic. Everything stays a JVM-side expression inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the JDK trims around numbers and times: U+0000 to U+0020.
EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# Java's floating-point literal grammar as accepted by Double.parseDouble:
# decimal with optional exponent and d/D/f/F suffix, hexadecimal with a binary
# exponent, or NaN / Infinity in exactly that case, each with an optional sign.
JAVA_DOUBLE = (
    r"\A[+-]?(?:NaN|Infinity"
    r"|(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?\d+[fFdD]?)\z"
)

# Device time: Y-M-D h:m:s[.F] with one space; Y four digits, M 1-12 and D 1-31
# in one or two digits, h/m/s one to six digits with an optional sign, F one to
# nine digits. Out-of-range days, hours, minutes and seconds roll forward.
DEVICE_TIME = (
    r"\A\d{4}-(?:0?[1-9]|1[0-2])-(?:0?[1-9]|[12]\d|3[01]) "
    r"[+-]?\d{1,6}:[+-]?\d{1,6}:[+-]?\d{1,6}(?:\.\d{1,9})?\z"
)

# Sensor ids: one or more ASCII letters, digits, '_' or '-', nothing else.
SENSOR_ID = r"\A[a-zA-Z0-9_-]+\z"

MICROS_PER_DAY = 86_400_000_000


def payload_fields(value: Column) -> Column:
    """Split a payload on commas after dropping trailing commas.

    ``String.split`` drops trailing empty fields while Spark's ``split`` keeps
    them, so trailing commas are removed first. Quotes have no meaning.
    """
    return F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)


def field_count(value: Column, fields: Column) -> Column:
    """Number of fields as the JDK counts them, given ``payload_fields(value)``.

    A payload of only commas has 0 fields, the empty payload 1, null 0.
    """
    return (
        F.when(value.isNull(), F.lit(0))
        .when((value != "") & (F.size(fields) == 1) & (F.get(fields, 0) == ""), F.lit(0))
        .otherwise(F.size(fields))
        .cast("int")
    )


def strip_edges(text: Column) -> Column:
    """Remove characters up to U+0020 at both ends, as ``String.trim`` does."""
    return F.regexp_replace(text, EDGE_CONTROL, "")


def is_java_number(stripped: Column) -> Column:
    """True when an edge-stripped field is a number for ``Double.parseDouble``.

    Spark's cast also takes ``nan``, ``inf`` and other casings; the JDK does
    not, so the grammar decides and the cast only supplies the value.
    """
    return F.coalesce(stripped.rlike(JAVA_DOUBLE), F.lit(False))


def java_number(stripped: Column) -> Column:
    """The nearest double of an edge-stripped field, or null if not a number."""
    return F.when(is_java_number(stripped), stripped.try_cast("double"))


def device_time_parts(stripped: Column) -> Column:
    """Split an edge-stripped device time into ``[Y, M, D, h, m, s, F?]``.

    Null when the text does not match ``DEVICE_TIME``. Dashes split only after
    a digit, so a signed hour such as ``-1`` keeps its sign. Stage this in its
    own projection and pass the result to ``device_time_from_parts``, so the
    split runs once per row.
    """
    matches = F.coalesce(stripped.rlike(DEVICE_TIME), F.lit(False))
    return F.when(matches, F.split(stripped, r"(?<=\d)-|[ :.]", -1))


def device_time_from_parts(parts: Column) -> Column:
    """The instant of ``device_time_parts`` output, or null.

    Midnight UTC on day 1 of the month plus D-1 days, h hours, m minutes, s
    seconds and the first six fraction digits, so 02-30 and 25:61:61 roll
    forward. The arithmetic is on microseconds since the epoch, so the session
    time zone plays no part.
    """
    month_start = F.make_date(F.get(parts, 0).cast("int"), F.get(parts, 1).cast("int"), F.lit(1))
    offset_seconds = (
        (F.get(parts, 2).cast("bigint") - 1) * 86_400
        + F.get(parts, 3).cast("bigint") * 3_600
        + F.get(parts, 4).cast("bigint") * 60
        + F.get(parts, 5).cast("bigint")
    )
    fraction = F.coalesce(F.rpad(F.substring(F.get(parts, 6), 1, 6), 6, "0"), F.lit("000000"))
    micros = F.unix_date(month_start).cast("bigint") * MICROS_PER_DAY + offset_seconds * 1_000_000 + fraction.cast("bigint")
    return F.when(parts.isNotNull(), F.timestamp_micros(micros))


def in_valid_range(ts: Column, now: Column) -> Column:
    """True when ``ts`` in whole milliseconds (rounded down) is in (0, now).

    Comparing microseconds against 1000 and now*1000 avoids the division:
    1970-01-01 00:00:00.0005 counts as 0 ms and fails.
    """
    micros = F.unix_micros(ts)
    return (micros >= 1_000) & (micros < F.unix_millis(now) * 1_000)


def utc_text(ts: Column) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss.f`` in UTC.

    Trailing fraction zeros are dropped but one digit is kept (``12:00:00.0``),
    the shape ``Timestamp.toString`` produces. Built from microseconds so the
    session time zone does not matter.
    """
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    day = _epoch_day(micros, of_day)
    clock = F.format_string(
        "%02d:%02d:%02d.%06d",
        (of_day / 3_600_000_000).cast("bigint"),
        F.pmod((of_day / 60_000_000).cast("bigint"), F.lit(60)),
        F.pmod((of_day / 1_000_000).cast("bigint"), F.lit(60)),
        F.pmod(of_day, F.lit(1_000_000)),
    )
    text = F.concat(F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"), F.lit(" "), clock)
    return F.regexp_replace(text, r"0{1,5}\z", "")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(_epoch_day(micros, F.pmod(micros, F.lit(MICROS_PER_DAY))).cast("int"))


def _epoch_day(micros: Column, of_day: Column) -> Column:
    """Whole days since the epoch, rounded down, from micros and micros-of-day.

    The numerator is an exact multiple of a day, so rounding the quotient
    removes any error from the double division.
    """
    return F.round((micros - of_day) / F.lit(MICROS_PER_DAY)).cast("bigint")


def delay_ms(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds as a double (negative if reversed)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)


def utc_instant(instant: str | datetime) -> Column:
    """A timestamp literal for a UTC instant (text like ``2025-06-01 00:00:00``).

    Built from microseconds since the epoch, so the session time zone does not
    shift it. A naive datetime is taken as UTC.
    """
    value = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds))
