"""Readings written out as messages say the same when they are read again."""

from __future__ import annotations

import pytest

from fieldpulse.plans import batch
from fieldpulse.sources import wire


def test_every_reading_is_written_to_its_topic(spark, odd):
    written = {r["topic"]: r["count"] for r in batch.republish_readings(spark, odd).groupBy("topic").count().collect()}
    read = {"temperature_humidity": batch.add_zone, "co2": batch.parse_co2, "soil_moisture": batch.parse_soil_moisture}
    assert written == {topic: job(spark, odd).count() for topic, job in read.items()}


@pytest.mark.parametrize("topic", ["wind", None])
def test_an_unknown_topic_fails(spark, scratch, topic):
    message = spark.createDataFrame([(topic, "a", "a,1,2024-06-01 00:00:00.0")], "topic string, msg_key string, value string")
    with pytest.raises(Exception, match="Unknown topic"):
        wire.write_messages(message, f"{scratch}/out")
