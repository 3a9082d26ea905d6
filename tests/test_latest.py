"""The live table of last readings: SQL over the topics, arrival order and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldpulse.kinds import KINDS
from fieldpulse.plans import streams
from fieldpulse.plans.batch_sql import LATEST_SENSOR_STATE
from fieldpulse.sources.topics import read_message_stream, read_messages, read_zones
from fieldpulse.streaming import latest
from fieldpulse.streaming.sinks import await_all
from tests.compare import duckdb_rows, mismatches, spark_rows

NOW = "2025-06-01 00:00:00"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_readings_match_sql(spark, folder, sf001, odd):
    data_dir = {"sf0.01": sf001, "odd": odd}[folder]
    found = streams.latest_sensor_state(spark, data_dir, NOW)
    columns, expected = duckdb_rows(data_dir, LATEST_SENSOR_STATE)
    assert found.columns == columns
    assert not mismatches(spark_rows(found), expected)


def test_order_restarts_and_batch_sizes_do_not_matter(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(latest, "FOLD_EVERY", 2)
    registry = read_zones(spark, f"{odd}/sensor_zones.parquet")
    topics = {kind: read_messages(spark, f"{odd}/{kind.table}.parquet").where("hash(msg_offset) % 4 = 0") for kind in KINDS}
    expected = spark_rows(latest.merge(latest.updates(topics, NOW)).select("sensorId", "th.temperature", "co2.timestamp"))
    path = f"{scratch}/latest"

    def run():
        arrived = {kind: read_message_stream(spark, f"{scratch}/{kind.table}", max_files_per_trigger=1) for kind in KINDS}
        await_all([latest.start_latest_state(latest.updates(arrived, NOW), path, trigger=None)])
        return latest.read_latest_state(spark, path, registry)

    for part in (2, 0, 1):  # the newest messages come first, and some come twice
        for kind, messages in topics.items():
            newest = F.ntile(3).over(Window.partitionBy(F.lit(kind.topic)).orderBy("timestamp")) == part + 1
            some = messages.withColumn("part", newest).where("part or hash(msg_offset) % 7 = 0").drop("part")
            some.repartition(2).write.mode("append").parquet(f"{scratch}/{kind.table}")
        found = run()
    assert not mismatches(spark_rows(found.select("sensorId", "temperature", "co2_time")), expected)
    assert found.count() == found.select("sensorId").distinct().count()
