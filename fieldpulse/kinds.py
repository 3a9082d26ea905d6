"""The three sensor kinds, described as data.

One parser and one aggregator serve all kinds; what differs between them is
listed here: the topic name, the table that holds its dump, the measurements in
the payload, and where the event time comes from.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SensorKind:
    """How a sensor kind's messages look and how they are read.

    ``time_from_payload`` is True when the reading's event time is the device
    clock in the payload (temperature/humidity); otherwise the envelope time is
    used and the payload's time field is ignored (CO2, soil moisture).
    ``zone_column`` says whether the typed record carries a ``zoneId`` column.
    """

    topic: str
    table: str
    measures: tuple[str, ...]
    time_from_payload: bool
    zone_column: bool

    @property
    def n_fields(self) -> int:
        """Fields in a well-formed payload: id, measurements, time."""
        return len(self.measures) + 2


TEMPERATURE_HUMIDITY = SensorKind(
    topic="temperature_humidity",
    table="th_messages",
    measures=("temperature", "humidity"),
    time_from_payload=True,
    zone_column=True,
)

CO2 = SensorKind(
    topic="co2",
    table="co2_messages",
    measures=("co2Level",),
    time_from_payload=False,
    zone_column=True,
)

SOIL_MOISTURE = SensorKind(
    topic="soil_moisture",
    table="soil_messages",
    measures=("soilMoisture",),
    time_from_payload=False,
    zone_column=False,
)

KINDS: tuple[SensorKind, ...] = (TEMPERATURE_HUMIDITY, CO2, SOIL_MOISTURE)
