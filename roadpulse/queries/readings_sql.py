"""DuckDB SQL equivalents of the queries in ``roadpulse.queries.readings``."""

from roadpulse.queries.cleaning_sql import (
    FIELDS,
    VALIDATED_READINGS,
    CLEAN_READINGS,
    READINGS,
)

_DEVICE_WINDOW = "PARTITION BY device_id ORDER BY date_time, id"
_ALERTED_IDS = "(SELECT telemetry_id FROM vehicle_alerts)"

CLEANING_SUMMARY = f"""
SELECT CASE grouping(received_date, device_id) WHEN 3 THEN 'total' WHEN 1 THEN 'day'
        ELSE 'device' END AS scope,
    received_date, device_id, count(*) AS loaded,
    count(*) FILTER (invalid_reason <> 'Registro duplicado') AS invalid,
    count(*) FILTER (invalid_reason = 'Registro duplicado') AS duplicates,
    count(invalid_reason) AS removed
FROM (SELECT *, received_at::DATE AS received_date FROM ({VALIDATED_READINGS}))
GROUP BY GROUPING SETS ((), (received_date), (device_id))"""

_RANGES = [
    ("rpm", 0, 9000),
    ("speed", 0, 250),
    ("coolant_temp", -40, 140),
    ("engine_load", 0, 100),
    ("latitude", -90, 90),
    ("longitude", -180, 180),
]
_RULES = [
    (field, "missing", f"{field} IS NULL", "NULL") for field in FIELDS.split(", ")
]
_RULES += [
    (field, "below", f"{field} < {low}", f"min({field})") for field, low, _ in _RANGES
]
_RULES += [
    (field, "above", f"{field} > {high}", f"max({field})") for field, _, high in _RANGES
]
_FAILED_RULE_COUNT = " + ".join(
    f"coalesce({condition}, false)::INT" for _, _, condition, _ in _RULES
)

RULE_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, '{failure}' AS failure, count(*) AS failing_rows,
        count(DISTINCT device_id) AS devices, count(*) FILTER ({_FAILED_RULE_COUNT} = 1) AS sole_rows,
        {worst_value_expr}::DOUBLE AS worst_value
    FROM ({READINGS}) WHERE {condition}"""
    for field, failure, condition, worst_value_expr in _RULES
)

_CONFLICTING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT {f}) > 1 THEN '{f}' END" for f, _, _ in _RANGES
)

CONFLICTING_READINGS = f"""
SELECT device_id, date_time, count(*) AS variants, min(id) AS first_id, max(id) AS last_id,
    concat_ws(',', {_CONFLICTING_FIELDS}) AS differing_fields
FROM ({CLEAN_READINGS}) GROUP BY ALL HAVING count(*) > 1"""

FROZEN_SENSOR_RUNS = f"""
SELECT device_id, first(id ORDER BY date_time, id) AS first_id, min(date_time) AS start_time,
    max(date_time) AS end_time, count(*) AS readings,
    [rpm, speed, coolant_temp, engine_load] = [0, 0, 0, 0] AS all_zero,
    count(DISTINCT latitude) > 1 OR count(DISTINCT longitude) > 1 AS moved
FROM (
    SELECT *, row_number() OVER ({_DEVICE_WINDOW}) - row_number() OVER (
        PARTITION BY device_id, rpm, speed, coolant_temp, engine_load ORDER BY date_time, id) AS run
    FROM ({CLEAN_READINGS})
) GROUP BY device_id, rpm, speed, coolant_temp, engine_load, run HAVING count(*) >= 5"""

_MOVEMENT_COLUMNS = """
    2 * 6371 * asin(least(1, sqrt(sin(radians(latitude - lag(latitude) OVER w) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(lag(latitude) OVER w))
        * sin(radians(longitude - lag(longitude) OVER w) / 2) ** 2))) AS distance_km,
    (epoch_us(date_time) - epoch_us(lag(date_time) OVER w)) / 1e6 AS gap_seconds"""

POSITION_JUMPS = f"""
SELECT id, device_id, date_time, lag(id) OVER w AS previous_id, {_MOVEMENT_COLUMNS}
FROM ({CLEAN_READINGS}) WHERE NOT (latitude = 0 AND longitude = 0) WINDOW w AS ({_DEVICE_WINDOW})
QUALIFY distance_km > 1 AND distance_km > 250 * gap_seconds / 3600"""

SHARED_DEVICES = f"""
SELECT device_id, count(DISTINCT date_time) AS clashes
FROM (
    SELECT device_id, date_time, {_MOVEMENT_COLUMNS}
    FROM ({READINGS})
    WHERE device_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND NOT (latitude = 0 AND longitude = 0)
    WINDOW w AS ({_DEVICE_WINDOW})
) WHERE gap_seconds < 55 AND distance_km > 1 AND distance_km > 250 * gap_seconds / 3600
GROUP BY device_id HAVING clashes >= 3"""

UPLOAD_DELAYS = """
WITH timed AS (
    SELECT *, (epoch_us(received_at) - epoch_us(date_time)) / 1e6 AS delay FROM vehicle_telemetry
    WHERE device_id IS NOT NULL AND delay IS NOT NULL
)
SELECT received_at::DATE AS received_date, count(*) AS readings,
    quantile_cont(delay, 0.5) AS median_seconds, quantile_cont(delay, 0.99) AS p99_seconds,
    max(delay) AS max_seconds, count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (overtaken) AS out_of_order_rows
FROM (
    SELECT *, date_time < max(date_time) OVER (PARTITION BY device_id ORDER BY received_at
        RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS overtaken
    FROM timed
) GROUP BY ALL"""

AUDIT_REASON_REPORT = """
WITH messages AS (
    SELECT original_id, device_id, removed_at, unnest(string_split(invalid_reason, '; ')) AS m
    FROM vehicle_telemetry_invalid
    QUALIFY row_number() OVER (PARTITION BY original_id ORDER BY removed_at, id) = 1
), causes AS (
    SELECT *, CASE WHEN m LIKE 'Campo obrigatório ausente: %' THEN m[28:] END AS missing,
        CASE WHEN m LIKE 'RPM fora da faixa: %' THEN 'rpm'
            WHEN m LIKE 'Velocidade fora da faixa: %' THEN 'speed'
            WHEN m LIKE 'Temperatura do motor fora da faixa: %' THEN 'coolant_temp'
            WHEN m LIKE 'Carga do motor fora da faixa: %' THEN 'engine_load'
            WHEN m LIKE 'Latitude inválida: %' THEN 'latitude'
            WHEN m LIKE 'Longitude inválida: %' THEN 'longitude' END AS outside
    FROM messages
)
SELECT removed_at::DATE AS removed_date,
    CASE WHEN missing IS NOT NULL THEN 'missing' WHEN outside IS NOT NULL THEN 'range'
        WHEN m = 'Registro duplicado' THEN 'duplicate' ELSE 'other' END AS category,
    coalesce(missing, outside, '') AS field,
    count(DISTINCT original_id) AS readings, count(DISTINCT device_id) AS devices
FROM causes GROUP BY ALL"""

TRIP_SUMMARIES = f"""
WITH starts AS (
    SELECT *, coalesce(date_time > lag(date_time) OVER ({_DEVICE_WINDOW}) + INTERVAL 300 SECONDS, true)
        AS begins
    FROM ({CLEAN_READINGS})
)
SELECT device_id, trip_no, min(date_time) AS start_time, max(date_time) AS end_time,
    count(*) AS readings, count(*) FILTER (speed = 0 AND rpm > 0) AS idle_readings,
    avg(speed) AS mean_speed, max(rpm) AS max_rpm, max(coolant_temp) AS max_coolant_temp,
    count(*) FILTER (id IN {_ALERTED_IDS}) AS alerted_readings
FROM (SELECT *, count(*) FILTER (begins) OVER ({_DEVICE_WINDOW}) AS trip_no FROM starts) GROUP BY ALL"""

ALERT_READINGS = """
WITH places AS (
    SELECT id AS telemetry_id, 'readings' AS found_in, * FROM vehicle_telemetry
    UNION ALL BY NAME
    SELECT original_id AS telemetry_id, 'audit' AS found_in, * FROM vehicle_telemetry_invalid
)
SELECT alerts.*, coalesce(found_in, 'nowhere') AS found_in,
    device_id, date_time, rpm, speed, coolant_temp, engine_load
FROM (
    SELECT telemetry_id, alert_type, count(*) AS alert_rows,
        count(DISTINCT alert_message) AS distinct_messages,
        max(anomaly_score) FILTER (NOT isnan(anomaly_score)) AS max_score
    FROM vehicle_alerts GROUP BY ALL
) alerts LEFT JOIN (
    SELECT * FROM places
    QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY found_in DESC, id DESC) = 1
) USING (telemetry_id)"""

_NUMBER_PATTERN = "(-?[0-9]+[.][0-9][0-9])"
_CLAUSE_PATTERN = (
    "(rpm|speed|coolant_temp|engine_load) anormal: "
    f"valor real={_NUMBER_PATTERN}, valor esperado={_NUMBER_PATTERN}, desvio={_NUMBER_PATTERN}"
)

ALERT_CLAUSES = f"""
SELECT telemetry_id, device_id, regexp_extract(clause, '{_CLAUSE_PATTERN}', 1) AS sensor,
    regexp_extract(clause, '{_CLAUSE_PATTERN}', 2)::DOUBLE AS real_value,
    regexp_extract(clause, '{_CLAUSE_PATTERN}', 3)::DOUBLE AS expected_value,
    regexp_extract(clause, '{_CLAUSE_PATTERN}', 4)::DOUBLE AS deviation, count(*) AS times
FROM (SELECT *, unnest(string_split(alert_message, ' | ')) AS clause FROM vehicle_alerts)
WHERE regexp_full_match(clause, '{_CLAUSE_PATTERN}') GROUP BY ALL"""

ALERT_LEAD_UP = f"""
SELECT a.id AS telemetry_id, a.device_id, a.date_time, count(k.id) AS readings,
    avg(k.rpm) AS mean_rpm, avg(k.speed) AS mean_speed, avg(k.coolant_temp) AS mean_coolant_temp,
    avg(k.engine_load) AS mean_engine_load, count(*) FILTER (k.id IN {_ALERTED_IDS}) AS earlier_alerts
FROM vehicle_telemetry a LEFT JOIN ({CLEAN_READINGS}) k ON k.device_id = a.device_id
    AND k.date_time >= a.date_time - INTERVAL 600 SECONDS AND k.date_time < a.date_time
WHERE a.id IN {_ALERTED_IDS} AND a.device_id IS NOT NULL AND a.date_time IS NOT NULL GROUP BY ALL"""
