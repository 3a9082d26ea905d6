"""A live table of every sensor's last readings.

Readings of all kinds are reduced to the last one per sensor and kind: the one with the
greatest time, then arrival, partition and offset. As the greatest wins, results can be
merged in any order and more than once. So a micro-batch just writes the last readings
of the sensors it has seen, and readers merge what they find. Late or repeated messages,
restarts and lost checkpoints never bring an older value back.

A run of the query has a folder of its own with ``FOLD_EVERY`` slots for changes. Before
it fills them again, it folds the whole table into one of two more slots. It overwrites
nothing else, so its storage stays bounded and every value is always in some slot.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldpulse.kinds import CO2, SOIL_MOISTURE, TEMPERATURE_HUMIDITY, SensorKind
from fieldpulse.operators import validation, zones
from fieldpulse.streaming.sinks import AVERAGE_TRIGGER, start_batch_sink

FOLD_EVERY = 32

# The column that holds a kind's last reading, and the name of its time in the result.
LAST = {TEMPERATURE_HUMIDITY: ("th", "th_time"), CO2: ("co2", "co2_time"), SOIL_MOISTURE: ("soil", "soil_time")}
_RECORD = ("msg_partition", "msg_offset")


def _readings(messages: DataFrame, kind: SensorKind, now: str | datetime | Column | None) -> DataFrame:
    """The sensor of each reading, and the reading with what orders it first."""
    if kind.time_from_payload:
        parsed = validation.valid_readings(messages, now)
    else:
        parsed = validation.parse_envelope_timed(messages, kind, _RECORD).withColumn("envelope_time", F.col("timestamp"))
    return parsed.select("sensorId", F.struct("timestamp", "envelope_time", *_RECORD, *kind.measures).alias(LAST[kind][0]))


def updates(topics: dict[SensorKind, DataFrame], now: str | datetime | Column | None = None) -> DataFrame:
    """Readings of several topics as one table or stream: the sensor and one column per kind.

    CO2 and soil messages are parsed strictly: a malformed one fails the job.
    """
    frames = [_readings(messages, kind, now) for kind, messages in topics.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def merge(changes: DataFrame) -> DataFrame:
    """The last reading of each kind per sensor."""
    return changes.groupBy("sensorId").agg(*[F.max(c).alias(c) for c in changes.columns if c != "sensorId"])


def _writer(path: str) -> Callable[[DataFrame, int], None]:
    run = f"r{uuid.uuid4().hex}"

    def write(batch: DataFrame, batch_id: int) -> None:
        own, slot = f"{path}/run={run}", batch_id % FOLD_EVERY
        merge(batch).write.mode("overwrite").parquet(f"{own}/slot={slot}")
        if slot == FOLD_EVERY - 1:
            folded = FOLD_EVERY + batch_id // FOLD_EVERY % 2
            others = ~((F.col("run") == run) & (F.col("slot") == folded))
            stored = batch.sparkSession.read.schema(_stored_schema(batch)).parquet(path).where(others)
            merge(stored.select(*batch.columns)).write.mode("overwrite").parquet(f"{own}/slot={folded}")

    return write


def _stored_schema(changes: DataFrame) -> str:
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changes.schema)
    return f"{fields}, run string, slot int"


def start_latest_state(changes: DataFrame, path: str, trigger: str | None = AVERAGE_TRIGGER) -> StreamingQuery:
    """Keep the table at ``path`` up to date with a stream of ``updates``."""
    return start_batch_sink(changes, path, _writer(path.rstrip("/")), trigger)


def read_latest_state(spark: SparkSession, path: str, registry: DataFrame) -> DataFrame:
    """One row per sensor: its present zone and its last readings with their times, null where it has none."""
    found = merge(spark.read.option("mergeSchema", True).option("ignoreMissingFiles", True).parquet(path).drop("run", "slot"))
    columns = [c for kind, (last, time) in LAST.items() for c in (*[f"{last}.{m}" for m in kind.measures], F.col(f"{last}.timestamp").alias(time))]
    return zones.add_zone(found, registry).select("sensorId", "zoneId", *columns)
