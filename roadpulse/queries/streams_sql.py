"""DuckDB SQL equivalents of the final results of ``roadpulse.queries.streams``."""

from roadpulse.queries.boxes_sql import POWER_RUNS, QUEUE_RECORDS
from roadpulse.queries.cleaning_sql import (
    FIELDS,
    VALIDATED_READINGS,
    CLEAN_READINGS,
    READINGS,
    RULE_FAILURES,
)
from roadpulse.queries.scoring_sql import LATEST_SCORES, features, scored
from roadpulse.queries.uploads_sql import INGEST_MESSAGES

STREAM_SNAPSHOTS = f"SELECT device_id, boot_id, tick_ms, record FROM ({QUEUE_RECORDS})"

STREAM_POWER_LOSS = f"""
SELECT device_id, boot_id, start_seq, start_ms, uptime_ms AS detected_ms, voltage
FROM (
    SELECT *, first_value(seq) OVER w AS start_seq, first_value(uptime_ms) OVER w AS start_ms
    FROM ({POWER_RUNS}) WHERE power_fail
    WINDOW w AS (PARTITION BY device_id, boot_id, spell ORDER BY uptime_ms, seq)
) WHERE uptime_ms > start_ms + 5000
QUALIFY row_number() OVER (PARTITION BY device_id, boot_id, spell ORDER BY uptime_ms, seq) = 1"""

STREAM_INGEST_MESSAGES = (
    f"SELECT *, {RULE_FAILURES} AS invalid_reason FROM ({INGEST_MESSAGES})"
)

STREAM_CLEAN_TELEMETRY = f"""
SELECT id, device_id, invalid_reason, CASE WHEN invalid_reason = 'Registro duplicado'
    THEN min(id) OVER (PARTITION BY {FIELDS}) END AS duplicate_of
FROM ({VALIDATED_READINGS})"""

STREAM_HOURLY_SENSORS = f"""
SELECT device_id, date_trunc('hour', date_time) AS hour_start, count(*) AS readings,
    avg(rpm) AS mean_rpm, max(rpm) AS max_rpm, avg(speed) AS mean_speed, max(speed) AS max_speed,
    avg(coolant_temp) AS mean_coolant_temp, max(coolant_temp) AS max_coolant_temp,
    avg(engine_load) AS mean_engine_load, max(engine_load) AS max_engine_load
FROM ({CLEAN_READINGS}) GROUP BY ALL"""

STREAM_REPORTING_GAPS = """
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 - 1 AS missed_readings
FROM (
    SELECT device_id, date_time AS gap_start,
        lead(date_time) OVER (PARTITION BY device_id ORDER BY date_time) AS gap_end
    FROM vehicle_telemetry WHERE device_id IS NOT NULL AND date_time IS NOT NULL
) WHERE gap_end >= gap_start + INTERVAL 120 SECONDS"""

STREAM_DEVICE_STATUS = f"""
SELECT device_id, telemetry_id, date_time, is_anomalous, anomaly_score, status
FROM ({LATEST_SCORES})"""

# For each in-order reading, the five latest rows for its device as of its arrival.
_READINGS_AS_OF_ARRIVAL = f"""
SELECT * FROM ({READINGS}) JOIN (
    SELECT device_id, id AS arrival FROM vehicle_telemetry
    QUALIFY date_time = max(date_time) OVER (PARTITION BY device_id ORDER BY id)
) USING (device_id) WHERE id <= arrival AND date_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY arrival ORDER BY date_time DESC, id DESC) <= 5"""

_ARRIVAL_FEATURES = (
    f"{features(_READINGS_AS_OF_ARRIVAL, 'device_id, arrival')} AND id = arrival"
)

STREAM_LIVE_ALERTS = f"""
SELECT telemetry_id, device_id, date_time, anomaly_score, alert_message
FROM ({scored(_ARRIVAL_FEATURES)}) WHERE is_anomalous"""
