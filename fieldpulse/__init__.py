"""fieldpulse: farm sensor telemetry on Spark.

Temperature/humidity, CO2 and soil-moisture messages arrive as comma-separated
payloads in a broker envelope. The package validates them, sets bad ones aside
with a reason, places sensors in zones, computes event-time window aggregates
and lands the readings in checkpointed, partitioned tables and JSON exports.

Every transformation is a ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so the same code serves batch backfills and Structured
Streaming.

Layout:

- ``functions``: column expressions (payload fields, number and time parsing,
  windows, size-checked lookups).
- ``sources``: topic tables and streams, the zone registry, table paths.
- ``operators``: validation, zoning, aggregation and data-quality reports.
- ``streaming``: landing, consolidation, export and monitor queries.
- ``plans``: one job per report or stream, taking a session and the folder
  that holds the source tables.
"""

from fieldpulse.kinds import CO2, KINDS, SOIL_MOISTURE, TEMPERATURE_HUMIDITY, SensorKind

__all__ = ["CO2", "KINDS", "SOIL_MOISTURE", "TEMPERATURE_HUMIDITY", "SensorKind"]
