"""Zones by time of reading, and sensors against the others of their zone.

All sensors and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime
import math

from fieldpulse.operators import aggregates, zones

DAY = [datetime.datetime(2024, 6, d) for d in range(1, 11)]


def test_readings_stay_in_the_zone_where_their_sensor_stood(spark):
    moves = [("a", "north", DAY[2]), ("a", "south", DAY[5]), ("a", None, DAY[8]), ("b", "north", DAY[0])]
    history = spark.createDataFrame(moves, "sensor_id string, zone_id string, valid_from timestamp")
    readings = spark.createDataFrame([(s, t) for s in ("a", "b", "c", None) for t in DAY] + [("a", DAY[5])] * 2, "sensorId string, timestamp timestamp")
    placed = zones.add_zone_at(readings, history)
    assert placed.columns == ["sensorId", "timestamp", "zoneId"]
    assert placed.count() == readings.count()
    of = lambda s: [r["zoneId"] for r in placed.where(placed["sensorId"].eqNullSafe(s)).orderBy("timestamp").collect()]
    assert of("a") == ["unknown"] * 2 + ["north"] * 3 + ["south"] * 5 + ["unknown"] * 2
    assert of("b") == ["north"] * 10
    assert of("c") == of(None) == ["unknown"] * 10
    # A later move changes nothing about earlier readings.
    before = zones.add_zone_at(readings, history.where(history["valid_from"] < DAY[5])).where(readings["timestamp"] < DAY[5])
    assert before.exceptAll(placed.where(placed["timestamp"] < DAY[5])).isEmpty()


def _deviations(spark, values):
    rows = [(s, "barn", DAY[0], t, 2 * t) for s, ts in values.items() for t in ts] + [("alone", "yard", DAY[0], 5.0, 6.0)]
    known = spark.createDataFrame(rows, "sensorId string, zoneId string, timestamp timestamp, temperature double, humidity double")
    return {r["sensorId"]: r for r in aggregates.deviation_from_zone(known).collect()}


def test_a_sensor_never_changes_what_it_is_compared_with(spark):
    values = {"a": [0.1, 0.2], "b": [0.3], "c": [0.7, 0.7, 0.1]}
    found = _deviations(spark, values)
    assert math.isclose(found["a"]["others_avg_temperature"], (0.3 + 0.7 + 0.7 + 0.1) / 4)
    assert found["alone"]["others_avg_temperature"] is None
    for sensor in values:
        changed = _deviations(spark, values | {sensor: [1e300]})
        for column in ("others_avg_temperature", "others_avg_humidity"):
            assert changed[sensor][column] == found[sensor][column]


def test_two_sensors_are_compared_with_each_other(spark):
    found = _deviations(spark, {"a": [0.1, 0.2, 0.4], "b": [0.3, 0.9]})
    for one, other in (("a", "b"), ("b", "a")):
        assert found[one]["others_avg_temperature"] == found[other]["avg_temperature"]
        assert found[one]["others_avg_humidity"] == found[other]["avg_humidity"]


def test_kinds_side_by_side_keep_to_themselves(spark):
    rows = [("z", DAY[0], 1.0, None), ("z", DAY[0], 3.0, None), ("z", DAY[0], None, math.nan), ("y", DAY[0], None, 4.0)]
    known = spark.createDataFrame(rows, "zoneId string, timestamp timestamp, temperature double, co2Level double")
    found = {r["zoneId"]: r for r in aggregates.zone_conditions(known, ["temperature", "co2Level"]).collect()}
    assert found["z"]["avg_temperature"] == 2.0 and math.isnan(found["z"]["avg_co2Level"])
    assert (found["y"]["avg_temperature"], found["y"]["avg_co2Level"]) == (None, 4.0)


def test_only_unmistakable_ids_are_corrected(spark):
    registry = spark.createDataFrame([(" DEV-1 ", "a"), ("dev-2", "b"), ("DEV-2", "c"), ("dev-3", None)], "sensor_id string, zone_id string")
    corrected = {tuple(r) for r in zones.corrected_registry(registry).collect()}
    assert corrected == {("dev-1", "a"), ("dev-2", "b"), ("DEV-2", "c"), ("dev-3", None)}
