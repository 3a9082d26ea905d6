"""SQL (DuckDB dialect) stating the results of the batch jobs that SQL can express.

Each constant computes one job's result from the source tables registered as
views under their names (``th_messages``, ``co2_messages``, ``soil_messages``,
``sensor_zones``). The tests run them in DuckDB and compare with the Spark
jobs. Validation is restated from its rules, without Spark: fields split on
commas after trailing commas are dropped, numbers follow the Java literal
grammar, device times are rolled forward from day 1 of the month. Times are
returned as UTC timestamps without zone. ``now`` is 2025-06-01 00:00:00 UTC.
"""

from __future__ import annotations

NOW_MICROS = "1748736000000000"

# Java floating-point literals (decimal, hexadecimal, NaN, Infinity).
_NUMBER = r"[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?\d+[fFdD]?)"
_TIME = r"\d{4}-(0?[1-9]|1[0-2])-(0?[1-9]|[12]\d|3[01]) [+-]?\d{1,6}:[+-]?\d{1,6}:[+-]?\d{1,6}(\.\d{1,9})?"
_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _number(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, '{_NUMBER}') THEN "
        f"CASE WHEN regexp_full_match({field}, '[+-]?NaN') THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match({field}, '[+]?Infinity') THEN 'Infinity'::DOUBLE "
        f"WHEN {field} = '-Infinity' THEN '-Infinity'::DOUBLE "
        f"ELSE TRY_CAST(regexp_replace({field}, '[fFdD]$', '') AS DOUBLE) END END"
    )


# One row per th_messages row with every check's outcome and the first error.
VALIDATED = f"""
WITH m AS (
    SELECT msg_partition, msg_offset, msg_key, value, timezone('UTC', "timestamp") AS envelope_time,
           regexp_replace(value, ',+$', '') AS stripped
    FROM th_messages
), s AS (
    SELECT *, string_split(stripped, ',') AS parts FROM m
), f AS (
    SELECT msg_partition, msg_offset, msg_key, value, envelope_time,
           CASE WHEN value IS NULL THEN 0 WHEN value <> '' AND stripped = '' THEN 0 ELSE len(parts) END AS n_fields,
           parts[1] AS f1, parts[2] AS f2, parts[3] AS f3, parts[4] AS f4,
           regexp_replace(parts[2], '{_EDGES}', '', 'g') AS t2,
           regexp_replace(parts[3], '{_EDGES}', '', 'g') AS t3,
           regexp_replace(parts[4], '{_EDGES}', '', 'g') AS t4
    FROM s
), p AS (
    SELECT *,
           coalesce(regexp_full_match(f1, '[a-zA-Z0-9_-]+'), false) AS id_ok,
           {_number('t2')} AS temperature,
           {_number('t3')} AS humidity,
           CASE WHEN regexp_full_match(t4, '{_TIME}') THEN
             date_diff('day', DATE '1970-01-01', make_date(
                 CAST(split_part(split_part(t4, ' ', 1), '-', 1) AS INTEGER),
                 CAST(split_part(split_part(t4, ' ', 1), '-', 2) AS INTEGER), 1))::BIGINT * 86400000000
             + ((CAST(split_part(split_part(t4, ' ', 1), '-', 3) AS BIGINT) - 1) * 86400
                + CAST(split_part(split_part(t4, ' ', 2), ':', 1) AS BIGINT) * 3600
                + CAST(split_part(split_part(t4, ' ', 2), ':', 2) AS BIGINT) * 60
                + CAST(split_part(split_part(split_part(t4, ' ', 2), ':', 3), '.', 1) AS BIGINT)) * 1000000
             + CAST(rpad(left(split_part(split_part(split_part(t4, ' ', 2), ':', 3), '.', 2), 6), 6, '0') AS BIGINT)
           END AS micros
    FROM f
), e AS (
    SELECT *,
      CASE WHEN value IS NULL OR n_fields <> 4 THEN 'format'
           WHEN NOT id_ok THEN 'sensor_id'
           WHEN temperature IS NULL THEN 'temperature'
           WHEN humidity IS NULL THEN 'humidity'
           WHEN micros IS NULL THEN 'timestamp_format'
           WHEN micros < 1000 OR micros >= {NOW_MICROS} THEN 'timestamp_range' END AS error_code
    FROM p
), validated AS (
    SELECT msg_partition, msg_offset, msg_key, value, envelope_time,
      CASE WHEN error_code IS NULL THEN f1 END AS sensorId,
      CASE WHEN error_code IS NULL THEN temperature END AS temperature,
      CASE WHEN error_code IS NULL THEN humidity END AS humidity,
      CASE WHEN error_code IS NULL THEN make_timestamp(micros) END AS "timestamp",
      error_code,
      CASE error_code
        WHEN 'format' THEN 'Invalid input format: ''' || coalesce(value, 'null') || '''. Expected 4 fields but found ' || n_fields || '.'
        WHEN 'sensor_id' THEN 'Invalid sensorId: ''' || f1 || '''. Must be alphanumeric and can include ''-'' or ''_''.'
        WHEN 'temperature' THEN 'Invalid temperature: ''' || coalesce(f2, 'null') || '''. Must be a number.'
        WHEN 'humidity' THEN 'Invalid humidity: ''' || coalesce(f3, 'null') || '''. Must be a number.'
        WHEN 'timestamp_format' THEN 'Invalid timestamp: ''' || coalesce(f4, 'null') || '''. Must be a valid timestamp.'
        WHEN 'timestamp_range' THEN 'Invalid timestamp: ''' || f4 || '''. Must be within a valid range.'
      END AS error,
      n_fields, f1, f2, f3, f4, id_ok, micros AS device_micros,
      p.temperature AS t_value, p.humidity AS h_value
    FROM e AS p
), valid AS (
    SELECT * FROM validated WHERE error_code IS NULL
), zoned AS (
    SELECT v.*, coalesce(z.zone_id, 'unknown') AS zoneId
    FROM valid v LEFT JOIN sensor_zones z ON z.sensor_id = v.sensorId
), known AS (
    SELECT * FROM zoned WHERE zoneId <> 'unknown'
)
"""


def _kind_rows(table: str, measure: str, name: str) -> str:
    """Expressions that give the parsed rows of an envelope-timed kind (three fields, numeric second) as ``name``."""
    return f"""{name}_fields AS (
    SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS parts, value, timezone('UTC', "timestamp") AS ts, msg_partition, msg_offset
    FROM {table}
), {name} AS (
    SELECT parts[1] AS sensorId,
           {_number("regexp_replace(parts[2], '" + _EDGES + "', '', 'g')")} AS {measure},
           ts AS "timestamp", msg_partition, msg_offset
    FROM {name}_fields
)
"""


def _kind(table: str, measure: str) -> str:
    return "WITH " + _kind_rows(table, measure, "parsed")


def _bucket(size: str, col: str = '"timestamp"') -> str:
    return f"time_bucket(INTERVAL '{size}', {col}, TIMESTAMP '1970-01-01')"


def _window_mean(source: str, size: str, key: str, measure: str, extra: str = "") -> str:
    return f"""
SELECT {_bucket(size)} AS windowStart, {_bucket(size)} + INTERVAL '{size}' AS windowEnd, {key},
       avg({measure}) AS avg_{measure}{extra}
FROM {source} GROUP BY ALL
"""


def _climate(size: str) -> str:
    return VALIDATED + f"""
SELECT {_bucket(size)} AS windowStart, {_bucket(size)} + INTERVAL '{size}' AS windowEnd, zoneId,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, count(*) AS reading_count
FROM known GROUP BY ALL
"""


CHECK_FIELD_COUNT = VALIDATED + """
SELECT msg_partition, msg_offset, value, n_fields::INTEGER AS n_fields,
       CASE WHEN value IS NULL OR n_fields <> 4 THEN 'format' END AS error_code,
       CASE WHEN value IS NULL OR n_fields <> 4 THEN
         'Invalid input format: ''' || coalesce(value, 'null') || '''. Expected 4 fields but found ' || n_fields || '.' END AS error
FROM validated
"""

CHECK_SENSOR_ID = VALIDATED + """
SELECT msg_partition, msg_offset, f1 AS sensor_field,
       CASE WHEN NOT id_ok THEN 'sensor_id' END AS error_code,
       CASE WHEN NOT id_ok THEN 'Invalid sensorId: ''' || f1 || '''. Must be alphanumeric and can include ''-'' or ''_''.' END AS error
FROM validated WHERE value IS NOT NULL AND n_fields = 4
"""

CHECK_MEASUREMENTS = VALIDATED + """
SELECT msg_partition, msg_offset, t_value AS temperature, h_value AS humidity,
       CASE WHEN t_value IS NULL THEN 'temperature' WHEN h_value IS NULL THEN 'humidity' END AS error_code,
       CASE WHEN t_value IS NULL THEN 'Invalid temperature: ''' || f2 || '''. Must be a number.'
            WHEN h_value IS NULL THEN 'Invalid humidity: ''' || f3 || '''. Must be a number.' END AS error
FROM validated WHERE value IS NOT NULL AND n_fields = 4
"""

CHECK_TIMESTAMP_FORMAT = VALIDATED + """
SELECT msg_partition, msg_offset, make_timestamp(device_micros) AS device_time,
       CASE WHEN device_micros IS NULL THEN 'timestamp_format' END AS error_code,
       CASE WHEN device_micros IS NULL THEN 'Invalid timestamp: ''' || f4 || '''. Must be a valid timestamp.' END AS error
FROM validated WHERE value IS NOT NULL AND n_fields = 4
"""

CHECK_TIMESTAMP_RANGE = VALIDATED + f"""
SELECT msg_partition, msg_offset, make_timestamp(device_micros) AS device_time,
       CASE WHEN device_micros < 1000 OR device_micros >= {NOW_MICROS} THEN 'timestamp_range' END AS error_code,
       CASE WHEN device_micros < 1000 OR device_micros >= {NOW_MICROS}
            THEN 'Invalid timestamp: ''' || f4 || '''. Must be within a valid range.' END AS error
FROM validated WHERE value IS NOT NULL AND n_fields = 4 AND device_micros IS NOT NULL
"""

VALIDATE_READINGS = VALIDATED + """
SELECT msg_partition, msg_offset, value, envelope_time, sensorId, temperature, humidity, "timestamp", error_code, error
FROM validated
"""

SPLIT_VALID_READINGS = VALIDATED + """
SELECT sensorId, temperature, humidity, "timestamp", NULL::VARCHAR AS zoneId FROM valid
"""

SPLIT_INVALID_READINGS = VALIDATED + """
SELECT msg_partition, msg_offset, value, envelope_time, error_code, error FROM validated WHERE error_code IS NOT NULL
"""

ADD_ZONE = VALIDATED + """
SELECT sensorId, temperature, humidity, "timestamp", zoneId FROM zoned
"""

KNOWN_ZONE_READINGS = VALIDATED + """
SELECT sensorId, temperature, humidity, "timestamp", zoneId FROM known
"""

UNKNOWN_ZONE_READINGS = VALIDATED + """
SELECT sensorId, temperature, humidity, "timestamp", zoneId FROM zoned WHERE zoneId = 'unknown'
"""

UNMAPPED_DEVICE_SUMMARY = VALIDATED + """
SELECT sensorId, count(*) AS reading_count, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM zoned WHERE zoneId = 'unknown' GROUP BY sensorId
"""

READINGS_PER_ZONE_SENSOR = VALIDATED + """
SELECT zoneId, sensorId, count(*) AS reading_count, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM zoned GROUP BY zoneId, sensorId
"""

SILENT_REGISTERED_SENSORS = VALIDATED + """
SELECT sensor_id, zone_id FROM sensor_zones WHERE sensor_id NOT IN (SELECT sensorId FROM valid)
"""

ZONE_MAP_NEAR_MISSES = (
    VALIDATED
    + """
, normed AS (
    SELECT lower(regexp_replace(sensorId, '"""
    + _EDGES
    + """', '', 'g')) AS norm, count(*) AS n FROM valid GROUP BY 1
)
SELECT z.sensor_id, z.zone_id, n.n AS reading_count
FROM sensor_zones z JOIN normed n ON lower(regexp_replace(z.sensor_id, '"""
    + _EDGES
    + """', '', 'g')) = n.norm
WHERE z.sensor_id NOT IN (SELECT sensorId FROM valid)
"""
)

AVG_TEMPERATURE_BY_ZONE = VALIDATED + _window_mean("known", "1 minute", "zoneId", "temperature")
AVG_HUMIDITY_BY_ZONE = VALIDATED + _window_mean("known", "1 minute", "zoneId", "humidity")
AVG_TEMPERATURE_BY_SENSOR = VALIDATED + _window_mean("valid", "1 minute", "sensorId", "temperature", ", count(*) AS reading_count")
HOURLY_ZONE_CLIMATE = _climate("1 hour")
DAILY_ZONE_CLIMATE = _climate("1 day")
WEEKLY_ZONE_CLIMATE = _climate("7 days")

ACTIVE_SENSORS_BY_ZONE = VALIDATED + f"""
SELECT {_bucket('1 hour')} AS windowStart, {_bucket('1 hour')} + INTERVAL '1 hour' AS windowEnd, zoneId,
       count(DISTINCT sensorId) AS active_sensors
FROM known GROUP BY ALL
"""

ZONE_REPORTING_COVERAGE = VALIDATED + f"""
, active AS (
    SELECT {_bucket('1 hour')} AS windowStart, {_bucket('1 hour')} + INTERVAL '1 hour' AS windowEnd, zoneId,
           count(DISTINCT sensorId) AS active_sensors
    FROM known GROUP BY ALL
), registered AS (
    SELECT zone_id AS zoneId, count(*) AS registered_sensors FROM sensor_zones WHERE zone_id IS NOT NULL GROUP BY 1
), feed AS (
    SELECT unnest(generate_series(date_trunc('hour', min(envelope_time)), date_trunc('hour', max(envelope_time)), INTERVAL '1 hour')) AS windowStart
    FROM m
), cells AS (
    SELECT windowStart, zoneId FROM feed, registered UNION SELECT windowStart, zoneId FROM active
)
SELECT c.windowStart, c.windowStart + INTERVAL '1 hour' AS windowEnd, c.zoneId, r.registered_sensors,
       coalesce(a.active_sensors, 0) AS active_sensors, coalesce(a.active_sensors, 0) / r.registered_sensors AS coverage
FROM cells c JOIN registered r USING (zoneId) LEFT JOIN active a USING (windowStart, zoneId)
"""

AVG_CO2_BY_SENSOR = _kind("co2_messages", "co2Level") + _window_mean("parsed", "1 minute", "sensorId", "co2Level")
AVG_SOIL_MOISTURE_BY_SENSOR = _kind("soil_messages", "soilMoisture") + _window_mean(
    "parsed", "1 minute", "sensorId", "soilMoisture"
)

_ZONED_KIND = """
, zoned_kind AS (
    SELECT p.*, coalesce(z.zone_id, 'unknown') AS zoneId
    FROM parsed p LEFT JOIN sensor_zones z ON z.sensor_id = p.sensorId
), known_kind AS (SELECT * FROM zoned_kind WHERE zoneId <> 'unknown')
"""

AVG_CO2_BY_ZONE = _kind("co2_messages", "co2Level") + _ZONED_KIND + _window_mean("known_kind", "1 minute", "zoneId", "co2Level")
AVG_SOIL_MOISTURE_BY_ZONE = (
    _kind("soil_messages", "soilMoisture") + _ZONED_KIND + _window_mean("known_kind", "1 minute", "zoneId", "soilMoisture")
)

PARSE_CO2 = _kind("co2_messages", "co2Level") + """
SELECT sensorId, co2Level, "timestamp", NULL::VARCHAR AS zoneId FROM parsed
"""

PARSE_SOIL_MOISTURE = _kind("soil_messages", "soilMoisture") + """
SELECT sensorId, soilMoisture, "timestamp" FROM parsed
"""

SHIFT_EVENT_TIME = """
SELECT msg_offset AS eventId, timezone('UTC', "timestamp") - INTERVAL '5 seconds' AS eventTime FROM th_messages
"""

SLIDING_EVENT_COUNT = f"""
WITH ev AS (
    SELECT msg_offset AS eventId, timezone('UTC', "timestamp") - INTERVAL '5 seconds' AS eventTime FROM th_messages
), w AS (
    SELECT {_bucket('30 seconds', 'eventTime')} AS s, eventId FROM ev
    UNION ALL
    SELECT {_bucket('30 seconds', 'eventTime')} - INTERVAL '30 seconds' AS s, eventId FROM ev
)
SELECT s AS windowStart, s + INTERVAL '1 minute' AS windowEnd, count(eventId) AS eventCount FROM w GROUP BY s
"""

TUMBLING_EVENT_COUNT = f"""
WITH t AS (SELECT timezone('UTC', "timestamp") AS "timestamp" FROM th_messages)
SELECT {_bucket('1 minute')} AS windowStart, {_bucket('1 minute')} + INTERVAL '1 minute' AS windowEnd, count(*) AS "count"
FROM t GROUP BY ALL
"""

_LABELLED = """
WITH labelled AS (
    SELECT 'temperature_humidity' AS topic, msg_partition, msg_offset, value, timezone('UTC', "timestamp") AS "timestamp" FROM th_messages
    UNION ALL
    SELECT 'co2', msg_partition, msg_offset, value, timezone('UTC', "timestamp") FROM co2_messages
    UNION ALL
    SELECT 'soil_moisture', msg_partition, msg_offset, value, timezone('UTC', "timestamp") FROM soil_messages
)
"""

MESSAGES_PER_MINUTE_BY_TOPIC = _LABELLED + f"""
SELECT topic, {_bucket('1 minute')} AS windowStart, {_bucket('1 minute')} + INTERVAL '1 minute' AS windowEnd,
       count(*) AS record_count, count(*) FILTER (WHERE value IS NULL) AS null_payloads
FROM labelled GROUP BY ALL
"""

DEDUPLICATE_MESSAGES = """
SELECT DISTINCT msg_partition, msg_offset, msg_key, value, timezone('UTC', "timestamp") AS "timestamp" FROM th_messages
"""

DUPLICATE_MESSAGE_REPORT = _LABELLED + """
SELECT topic, msg_partition, msg_offset, count(*) AS copies FROM labelled GROUP BY ALL HAVING count(*) > 1
"""

RESENT_MESSAGES = _LABELLED + """
, records AS (SELECT DISTINCT topic, value, msg_partition, msg_offset, "timestamp" FROM labelled WHERE value IS NOT NULL)
SELECT topic, value, count(*) AS records, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM records GROUP BY topic, value HAVING count(*) > 1
"""

SENSOR_REPORTING_GAPS = VALIDATED + f"""
, active AS (
    SELECT DISTINCT sensorId, {_bucket('1 minute')} AS minute FROM valid
), paired AS (
    SELECT sensorId, minute, lead(minute) OVER (PARTITION BY sensorId ORDER BY minute) AS next_minute FROM active
), gaps AS (
    SELECT sensorId, minute + INTERVAL '1 minute' AS gap_start,
           coalesce(next_minute, (SELECT date_trunc('minute', max(envelope_time)) + INTERVAL '1 minute' FROM m)) AS gap_end,
           next_minute IS NULL AS still_silent
    FROM paired
)
SELECT *, date_diff('minute', gap_start, gap_end) AS silent_minutes FROM gaps WHERE date_diff('minute', gap_start, gap_end) >= 10
"""

STUCK_SENSOR_READINGS = VALIDATED + f"""
SELECT {_bucket('1 hour')} AS windowStart, {_bucket('1 hour')} + INTERVAL '1 hour' AS windowEnd, sensorId,
       count(*) AS reading_count, min(temperature) AS temperature, min(humidity) AS humidity
FROM valid GROUP BY ALL
HAVING count(*) >= 5 AND min(temperature) = max(temperature) AND min(humidity) = max(humidity)
"""

NON_FINITE_READINGS = VALIDATED + """
SELECT msg_partition, msg_offset, sensorId, temperature, humidity, "timestamp" FROM valid
WHERE isnan(temperature) OR isinf(temperature) OR isnan(humidity) OR isinf(humidity)
"""

INVALID_READING_COUNTS = VALIDATED + f"""
SELECT {_bucket('1 hour', 'envelope_time')} AS windowStart, {_bucket('1 hour', 'envelope_time')} + INTERVAL '1 hour' AS windowEnd,
       error_code, count(*) AS invalid_count
FROM validated WHERE error_code IS NOT NULL GROUP BY ALL
"""

INVALID_READINGS_BY_KEY = VALIDATED + """
SELECT msg_key, error_code, count(*) AS invalid_count, min(envelope_time) AS first_seen, max(envelope_time) AS last_seen
FROM validated WHERE error_code IS NOT NULL GROUP BY ALL
"""

INGEST_RECONCILIATION = VALIDATED + f"""
, outcome AS (
    SELECT v.envelope_time, v.error_code, coalesce(z.zone_id, 'unknown') AS zoneId
    FROM validated v LEFT JOIN sensor_zones z ON z.sensor_id = v.sensorId
)
SELECT {_bucket('1 hour', 'envelope_time')} AS windowStart, {_bucket('1 hour', 'envelope_time')} + INTERVAL '1 hour' AS windowEnd,
       count(*) AS records,
       count(*) FILTER (WHERE error_code IS NULL) AS landed,
       count(*) FILTER (WHERE error_code IS NULL AND zoneId = 'unknown') AS unmapped,
       count(*) FILTER (WHERE error_code IS NOT NULL) AS quarantined
FROM outcome GROUP BY ALL
"""

_DELAY = """
, delayed AS (
    SELECT *, (epoch_us(envelope_time) - epoch_us("timestamp")) / 1000.0 AS delay_ms FROM zoned
)
"""

ARRIVAL_DELAY_BY_SENSOR = VALIDATED + _DELAY + """
SELECT sensorId, count(*) AS reading_count, min(delay_ms) AS min_delay_ms, avg(delay_ms) AS avg_delay_ms, max(delay_ms) AS max_delay_ms
FROM delayed GROUP BY sensorId
"""

SENSOR_CLOCK_DRIFT = VALIDATED + _DELAY + """
SELECT sensorId, CAST("timestamp" AS DATE) AS day, count(*) AS reading_count, avg(delay_ms) AS avg_delay_ms,
       stddev_samp(delay_ms) AS stddev_delay_ms, min(delay_ms) AS min_delay_ms, max(delay_ms) AS max_delay_ms
FROM delayed GROUP BY ALL
"""

LATE_READINGS_BY_ZONE_DAY = VALIDATED + _DELAY + """
SELECT zoneId, CAST("timestamp" AS DATE) AS day, count(*) AS reading_count, count(*) FILTER (WHERE delay_ms > 60000) AS late_count
FROM delayed GROUP BY ALL
"""

SENSOR_ZONE_DEVIATION = VALIDATED + f"""
, readings AS (
    SELECT {_bucket("1 hour")} AS windowStart, zoneId, sensorId, temperature, humidity
    FROM known WHERE isfinite(temperature) AND isfinite(humidity)
), sensors AS (
    SELECT windowStart, zoneId, sensorId, count(*) AS n, avg(temperature) AS t, avg(humidity) AS h FROM readings GROUP BY ALL
)
SELECT s.windowStart, s.windowStart + INTERVAL '1 hour' AS windowEnd, s.zoneId, s.sensorId, any_value(s.n) AS reading_count,
       any_value(s.t) AS avg_temperature, any_value(s.h) AS avg_humidity,
       avg(r.temperature) AS others_avg_temperature, avg(r.humidity) AS others_avg_humidity
FROM sensors s LEFT JOIN readings r ON r.windowStart = s.windowStart AND r.zoneId = s.zoneId AND r.sensorId <> s.sensorId
GROUP BY s.windowStart, s.zoneId, s.sensorId
"""

UNIFIED_ZONE_CONDITIONS = VALIDATED + f"""
, {_kind_rows("co2_messages", "co2Level", "co2")}, {_kind_rows("soil_messages", "soilMoisture", "soil")}, stacked AS (
    SELECT sensorId, "timestamp", temperature, humidity, NULL::DOUBLE AS co2Level, NULL::DOUBLE AS soilMoisture FROM valid
    UNION ALL SELECT sensorId, "timestamp", NULL, NULL, co2Level, NULL FROM co2
    UNION ALL SELECT sensorId, "timestamp", NULL, NULL, NULL, soilMoisture FROM soil
)
SELECT {_bucket("1 minute")} AS windowStart, {_bucket("1 minute")} + INTERVAL '1 minute' AS windowEnd, zone_id AS zoneId,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, avg(co2Level) AS avg_co2Level, avg(soilMoisture) AS avg_soilMoisture
FROM stacked JOIN sensor_zones ON sensor_id = sensorId WHERE zone_id <> 'unknown' GROUP BY ALL
"""

LATEST_SENSOR_STATE = VALIDATED + f"""
, {_kind_rows("co2_messages", "co2Level", "co2")}, {_kind_rows("soil_messages", "soilMoisture", "soil")}, th AS (
    SELECT DISTINCT ON (sensorId) sensorId, temperature, humidity, "timestamp" AS th_time FROM valid
    ORDER BY sensorId, "timestamp" DESC, envelope_time DESC, msg_partition DESC, msg_offset DESC
), last_co2 AS (
    SELECT DISTINCT ON (sensorId) sensorId, co2Level, "timestamp" AS co2_time FROM co2 ORDER BY sensorId, "timestamp" DESC, msg_partition DESC, msg_offset DESC
), last_soil AS (
    SELECT DISTINCT ON (sensorId) sensorId, soilMoisture, "timestamp" AS soil_time FROM soil ORDER BY sensorId, "timestamp" DESC, msg_partition DESC, msg_offset DESC
)
SELECT sensorId, coalesce(zone_id, 'unknown') AS zoneId, temperature, humidity, th_time, co2Level, co2_time, soilMoisture, soil_time
FROM th FULL JOIN last_co2 USING (sensorId) FULL JOIN last_soil USING (sensorId) LEFT JOIN sensor_zones ON sensor_id = sensorId
"""

BY_QUERY: dict[str, str] = {
    "check_field_count": CHECK_FIELD_COUNT,
    "check_sensor_id": CHECK_SENSOR_ID,
    "check_measurements": CHECK_MEASUREMENTS,
    "check_timestamp_format": CHECK_TIMESTAMP_FORMAT,
    "check_timestamp_range": CHECK_TIMESTAMP_RANGE,
    "validate_readings": VALIDATE_READINGS,
    "split_valid_readings": SPLIT_VALID_READINGS,
    "split_invalid_readings": SPLIT_INVALID_READINGS,
    "add_zone": ADD_ZONE,
    "known_zone_readings": KNOWN_ZONE_READINGS,
    "unknown_zone_readings": UNKNOWN_ZONE_READINGS,
    "unmapped_device_summary": UNMAPPED_DEVICE_SUMMARY,
    "readings_per_zone_sensor": READINGS_PER_ZONE_SENSOR,
    "silent_registered_sensors": SILENT_REGISTERED_SENSORS,
    "zone_map_near_misses": ZONE_MAP_NEAR_MISSES,
    "avg_temperature_by_zone": AVG_TEMPERATURE_BY_ZONE,
    "avg_humidity_by_zone": AVG_HUMIDITY_BY_ZONE,
    "avg_temperature_by_sensor": AVG_TEMPERATURE_BY_SENSOR,
    "hourly_zone_climate": HOURLY_ZONE_CLIMATE,
    "daily_zone_climate": DAILY_ZONE_CLIMATE,
    "weekly_zone_climate": WEEKLY_ZONE_CLIMATE,
    "active_sensors_by_zone": ACTIVE_SENSORS_BY_ZONE,
    "zone_reporting_coverage": ZONE_REPORTING_COVERAGE,
    "avg_co2_by_sensor": AVG_CO2_BY_SENSOR,
    "avg_soil_moisture_by_sensor": AVG_SOIL_MOISTURE_BY_SENSOR,
    "avg_co2_by_zone": AVG_CO2_BY_ZONE,
    "avg_soil_moisture_by_zone": AVG_SOIL_MOISTURE_BY_ZONE,
    "unified_zone_conditions": UNIFIED_ZONE_CONDITIONS,
    "sensor_zone_deviation": SENSOR_ZONE_DEVIATION,
    "parse_co2": PARSE_CO2,
    "parse_soil_moisture": PARSE_SOIL_MOISTURE,
    "shift_event_time": SHIFT_EVENT_TIME,
    "sliding_event_count": SLIDING_EVENT_COUNT,
    "tumbling_event_count": TUMBLING_EVENT_COUNT,
    "messages_per_minute_by_topic": MESSAGES_PER_MINUTE_BY_TOPIC,
    "deduplicate_messages": DEDUPLICATE_MESSAGES,
    "duplicate_message_report": DUPLICATE_MESSAGE_REPORT,
    "resent_messages": RESENT_MESSAGES,
    "non_finite_readings": NON_FINITE_READINGS,
    "sensor_reporting_gaps": SENSOR_REPORTING_GAPS,
    "stuck_sensor_readings": STUCK_SENSOR_READINGS,
    "invalid_reading_counts": INVALID_READING_COUNTS,
    "invalid_readings_by_key": INVALID_READINGS_BY_KEY,
    "ingest_reconciliation": INGEST_RECONCILIATION,
    "arrival_delay_by_sensor": ARRIVAL_DELAY_BY_SENSOR,
    "late_readings_by_zone_day": LATE_READINGS_BY_ZONE_DAY,
    "sensor_clock_drift": SENSOR_CLOCK_DRIFT,
}
