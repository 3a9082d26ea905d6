"""Round-trip properties of number parsing and time rendering, on generated values."""

from __future__ import annotations

import datetime
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldpulse.functions.payload import device_time_from_parts, device_time_parts, java_number, utc_text

EPOCH = datetime.datetime(1970, 1, 1)

finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
instants = st.integers(min_value=-62_135_596_800_000_000, max_value=253_402_300_799_999_999)


@settings(max_examples=5, deadline=None)
@given(st.lists(finite, min_size=50, max_size=50))
def test_python_float_text_parses_to_the_same_double(spark, values):
    df = spark.createDataFrame([(repr(v), v) for v in values], "text string, expected double")
    rows = df.select("expected", java_number(F.col("text")).alias("parsed")).collect()
    assert all(r["parsed"] == r["expected"] or (math.isnan(r["parsed"]) and math.isnan(r["expected"])) for r in rows)


@settings(max_examples=5, deadline=None)
@given(st.lists(instants, min_size=50, max_size=50))
def test_rendered_times_parse_back_to_the_same_instant(spark, micros):
    df = spark.createDataFrame([(m,) for m in micros], "us long").select("us", F.timestamp_micros("us").alias("ts"))
    rendered = df.select("us", utc_text(F.col("ts")).alias("text"))
    parts = rendered.select("us", "text", device_time_parts(F.col("text")).alias("parts"))
    back = parts.select("us", "text", F.unix_micros(device_time_from_parts(F.col("parts"))).alias("back")).collect()
    assert all(r["back"] == r["us"] for r in back), [r for r in back if r["back"] != r["us"]][:3]
    assert all(r["text"][:4].isdigit() and len(r["text"]) >= 21 for r in back)


def _jdk_field_count(text: str) -> int:
    """Fields as String.split(",") returns them: trailing empty fields dropped."""
    if text == "":
        return 1
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return len(parts)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="a, ", max_size=8), min_size=50, max_size=50))
def test_field_count_matches_the_jdk_split(spark, texts):
    from fieldpulse.functions.payload import field_count, payload_fields

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["n"] for r in df.select(field_count(F.col("v"), payload_fields(F.col("v"))).alias("n")).collect()]
    assert got == [_jdk_field_count(t) for t in texts]
