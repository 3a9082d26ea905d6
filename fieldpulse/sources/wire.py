"""Wire format: decoding broker envelopes and encoding readings as messages.

Payloads are text: the sensor id, its measurements and the time. Encoding renders
numbers with Java's shortest round-trip form (``23.5``, ``1.0E7``, ``NaN``)
and the time as ``yyyy-MM-dd HH:mm:ss.f`` in UTC, so validating an encoded
message returns the same reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.payload import utc_text
from fieldpulse.kinds import KINDS, TEMPERATURE_HUMIDITY, SensorKind


def decode_envelope(messages: DataFrame, topic: str) -> DataFrame:
    """Keep the payload text and envelope time of each record, labelled by topic.

    Partition, offset and key are dropped; the payload is passed unchanged.
    """
    return messages.select(
        F.lit(topic).alias("topic"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def encode_readings(readings: DataFrame, kind: SensorKind = TEMPERATURE_HUMIDITY) -> DataFrame:
    """Render typed readings as ``(topic, msg_key, value)`` messages keyed by sensor.

    Keying by sensor spreads sensors over broker partitions while keeping each
    sensor's messages in order. The result can feed a Kafka or file sink.
    Readers of CO2 and soil messages take the time of the broker's envelope, not
    the one in the payload.
    """
    parts = [F.col("sensorId")]
    parts += [F.col(m).cast("string") for m in kind.measures]
    parts.append(utc_text(F.col("timestamp")))
    return readings.select(
        F.lit(kind.topic).alias("topic"),
        F.col("sensorId").alias("msg_key"),
        F.concat_ws(",", *parts).alias("value"),
    )


def write_messages(messages: DataFrame, path: str) -> None:
    """Write ``(topic, msg_key, value)`` messages to a new table, ready to replay; an unknown topic is an error."""
    topic = F.col("topic")
    unknown = F.raise_error(F.concat(F.lit("Unknown topic: "), F.coalesce(topic, F.lit("null"))))
    known = F.when(topic.isin([kind.topic for kind in KINDS]), topic).otherwise(unknown)
    messages.select(known.alias("topic"), "msg_key", "value").write.parquet(path)


def publish_to_kafka(messages: DataFrame, bootstrap: str) -> None:
    """Write ``(topic, msg_key, value)`` messages to Kafka, each to its own topic.

    Needs the Kafka connector on the classpath; without it, write the same
    DataFrame to a file table instead.
    """
    (
        messages.select(F.col("topic"), F.col("msg_key").alias("key"), F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .save()
    )
