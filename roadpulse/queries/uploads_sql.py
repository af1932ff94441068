"""DuckDB SQL equivalents of the queries in ``roadpulse.queries.uploads``."""

from roadpulse.queries.boxes_sql import (
    QUEUED_RECORDS,
    RECORD_VALUES,
    parse_measurements_sql,
)
from roadpulse.queries.cleaning_sql import (
    FIELDS,
    READINGS,
    RULE_FAILURES,
    validation_sql,
)
from roadpulse.queries.scoring_sql import features, latest, scored

# DuckDB's JSON reader accepts a trailing comma, which strict JSON does not.
_MESSAGES = r"""
SELECT *, CASE WHEN json_valid(payload) THEN CASE
    WHEN json_type(payload) = 'ARRAY' AND NOT regexp_matches(payload, ',\s*\]\s*$')
        AND list_has_all(['VARCHAR'], json_type(payload, '$[*]'))
    THEN json_extract_string(payload, '$[*]') END END AS strings
FROM (SELECT DISTINCT * FROM uplink_messages)"""

_RECORDS = f"""
SELECT *, string_split(record, ',') AS f FROM (
    SELECT message_id, (generate_subscripts(strings, 1) - 1)::INT AS record_no, device_id,
        received_at, unnest(strings) AS record
    FROM ({_MESSAGES})
)"""

INGEST_MESSAGES = f"""
SELECT message_id, record_no, device_id, {RECORD_VALUES}, received_at
FROM ({_RECORDS}) WHERE len(f) = 7"""

REJECTED_MESSAGES = f"""
SELECT message_id, -1 AS record_no, device_id, 'bad_payload' AS reason, payload AS raw_text
FROM ({_MESSAGES}) WHERE strings IS NULL
UNION ALL
SELECT message_id, record_no, device_id, 'bad_record', record FROM ({_RECORDS}) WHERE len(f) <> 7"""

RECONCILE_UPLOADS = f"""
WITH sent AS (SELECT device_id, record FROM ({QUEUED_RECORDS})),
received AS (SELECT device_id, record FROM ({_RECORDS}) WHERE device_id IS NOT NULL)
SELECT device_id, count(*) FILTER (side = 'sent') AS queued,
    count(*) FILTER (side = 'received') AS delivered,
    count(*) FILTER (side = 'both') AS matched_records,
    queued - matched_records AS lost, delivered - matched_records AS surplus
FROM (
    SELECT device_id, 'sent' AS side FROM sent
    UNION ALL SELECT device_id, 'received' FROM received
    UNION ALL SELECT device_id, 'both' FROM (FROM sent INTERSECT ALL FROM received)
) GROUP BY device_id"""

MERGE_INGESTED_READINGS = f"""
SELECT message_id, record_no, device_id, date_time,
    CASE WHEN {RULE_FAILURES} IS NOT NULL THEN 'invalid' WHEN held_as IS NOT NULL THEN 'stored'
        WHEN row_number() OVER (PARTITION BY {FIELDS} ORDER BY message_id, record_no) > 1
        THEN 'repeat' ELSE 'inserted' END AS outcome,
    CASE WHEN outcome = 'stored' THEN held_as END AS stored_id
FROM ({INGEST_MESSAGES})
LEFT JOIN (SELECT {FIELDS}, min(id) AS held_as FROM vehicle_telemetry GROUP BY ALL)
USING ({FIELDS})"""

_UPLOADS = f"SELECT *, [message_id, record_no] AS id FROM ({INGEST_MESSAGES})"
_CLEAN_UPLOADS = (
    f"SELECT * FROM ({validation_sql(_UPLOADS, 'id')}) WHERE invalid_reason IS NULL"
)

MESSAGES_TO_ALERTS = f"""
SELECT device_id, telemetry_id[1] AS message_id, telemetry_id[2]::INT AS record_no, date_time,
    alert_type, alert_message, anomaly_score
FROM ({scored(latest(features(_CLEAN_UPLOADS)))}) WHERE is_anomalous"""

# Use lists as surrogate ids with the same sort order: stored readings first, then uploads by week.
_ARRIVALS = f"""
SELECT * REPLACE ([0, 0, id, 0] AS id) FROM ({READINGS})
UNION ALL BY NAME
SELECT *, date_trunc('week', received_at)::DATE AS cycle_week,
    [1, cycle_week - DATE '2000-01-01', message_id, record_no] AS id
FROM ({INGEST_MESSAGES})"""
_READINGS_AS_OF_WEEK = """
SELECT * FROM verdicts
JOIN (SELECT DISTINCT cycle_week AS week FROM verdicts WHERE cycle_week IS NOT NULL)
ON cycle_week IS NULL OR cycle_week <= week WHERE invalid_reason IS NULL"""
_CYCLE_KEY = "device_id, week"

# Each uploaded record's outcome after the weekly cycles, excluding the generated ids.
CYCLE_OUTCOMES = f"""
WITH verdicts AS MATERIALIZED ({validation_sql(_ARRIVALS, "id")}), raised AS (
    SELECT telemetry_id AS id, min(week) AS alert_week, arg_min(anomaly_score, week) AS score
    FROM ({scored(latest(features(_READINGS_AS_OF_WEEK, _CYCLE_KEY), _CYCLE_KEY), _CYCLE_KEY)})
    WHERE is_anomalous GROUP BY ALL
)
SELECT message_id, record_no, device_id, date_time, cycle_week, invalid_reason, alert_week,
    score AS anomaly_score
FROM verdicts LEFT JOIN raised USING (id) WHERE message_id IS NOT NULL"""


def _parse_timestamp_sql(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'
        THEN try_cast({expr} AS TIMESTAMP) END"""


IMPORT_TELEMETRY_DUMP = f"""
WITH lines AS (
    SELECT *, rtrim(line, chr(13)) AS body, string_split(body, ',') AS parts,
        CASE WHEN len(parts) = 10 AND regexp_full_match(parts[1], '[0-9]{{1,18}}')
            THEN parts END AS f
    FROM telemetry_dump WHERE body <> '' AND NOT starts_with(body, 'id,')
)
SELECT line_id, file_name, f IS NULL AS malformed, f[1]::BIGINT AS id,
    nullif(f[2], '') AS device_id, {_parse_timestamp_sql("f[3]")} AS date_time, {parse_measurements_sql(4)},
    {_parse_timestamp_sql("f[10]")} AS received_at,
    coalesce(f[3] <> '' AND date_time IS NULL OR f[10] <> '' AND received_at IS NULL, false)
    AS bad_time
FROM lines"""

_VALUE_COLUMNS = f"{FIELDS}, received_at"

UPSERT_TELEMETRY_DUMP = f"""
WITH winners AS (
    SELECT * FROM ({IMPORT_TELEMETRY_DUMP}) WHERE NOT malformed
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
)
SELECT id, {_VALUE_COLUMNS}, is_valid, CASE WHEN known IS NULL THEN 'inserted'
    WHEN known IS DISTINCT FROM row({_VALUE_COLUMNS}) THEN 'updated' ELSE 'unchanged' END AS action
FROM winners LEFT JOIN (SELECT id, is_valid, row({_VALUE_COLUMNS}) AS known FROM ({READINGS})) USING (id)
UNION ALL
SELECT id, {_VALUE_COLUMNS}, is_valid, 'unchanged' FROM ({READINGS}) ANTI JOIN winners USING (id)"""
