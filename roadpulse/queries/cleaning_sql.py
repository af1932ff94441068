"""DuckDB SQL equivalents of the queries in ``roadpulse.queries.cleaning``."""

FIELDS = (
    "device_id, date_time, rpm, speed, coolant_temp, engine_load, latitude, longitude"
)

WITHOUT_NAN = """* REPLACE (
    CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude,
    CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude)"""

READINGS = f"SELECT {WITHOUT_NAN} FROM vehicle_telemetry"
AUDIT = f"SELECT {WITHOUT_NAN} FROM vehicle_telemetry_invalid"

_MISSING_FIELD_CHECKS = ", ".join(
    f"CASE WHEN {field} IS NULL THEN 'Campo obrigatório ausente: {field}' END"
    for field in FIELDS.split(", ")
)

RULE_FAILURES = f"""coalesce(
    nullif(concat_ws('; ', {_MISSING_FIELD_CHECKS}), ''),
    nullif(concat_ws('; ',
        CASE WHEN rpm NOT BETWEEN 0 AND 9000 THEN 'RPM fora da faixa: ' || rpm END,
        CASE WHEN speed NOT BETWEEN 0 AND 250 THEN 'Velocidade fora da faixa: ' || speed END,
        CASE WHEN coolant_temp NOT BETWEEN -40 AND 140
            THEN 'Temperatura do motor fora da faixa: ' || coolant_temp END,
        CASE WHEN engine_load NOT BETWEEN 0 AND 100
            THEN 'Carga do motor fora da faixa: ' || engine_load END,
        CASE WHEN abs(latitude) > 90 THEN 'Latitude inválida: ' || latitude END,
        CASE WHEN abs(longitude) > 180 THEN 'Longitude inválida: ' || longitude END), ''))"""


def validation_sql(readings_sql: str, order_by: str) -> str:
    """Return SQL that adds ``invalid_reason``, flagging duplicates after the first by ``order_by``."""
    return f"""
    SELECT *, coalesce({RULE_FAILURES}, CASE
        WHEN row_number() OVER (PARTITION BY {FIELDS} ORDER BY {order_by}) > 1
        THEN 'Registro duplicado' END) AS invalid_reason
    FROM ({readings_sql})"""


VALIDATED_READINGS = validation_sql(READINGS, "id")
CLEAN_READINGS = f"SELECT * FROM ({VALIDATED_READINGS}) WHERE invalid_reason IS NULL"

CLEAN_TELEMETRY = f"SELECT id, device_id, invalid_reason FROM ({VALIDATED_READINGS})"

_WEEKLY_LOADS = (
    f"SELECT *, date_trunc('week', received_at)::DATE AS load_week FROM ({READINGS})"
)
CLEAN_INCREMENTAL_LOADS = f"""
SELECT id, load_week, invalid_reason, CASE WHEN invalid_reason = 'Registro duplicado'
    THEN first_value(id) OVER (PARTITION BY {FIELDS} ORDER BY load_week NULLS LAST, id)
    END AS duplicate_of
FROM ({validation_sql(_WEEKLY_LOADS, "load_week NULLS LAST, id")})"""

CLEAN_DATABASE_TABLE = f"""
SELECT id, CASE WHEN invalid_reason IS NULL THEN 'readings' ELSE 'audit' END AS held_in,
    device_id, date_time, invalid_reason
FROM ({VALIDATED_READINGS})"""

APPEND_AUDIT_ROWS = f"""
SELECT original_id, {FIELDS}, received_at, invalid_reason, false AS is_new FROM ({AUDIT})
UNION ALL
SELECT id, {FIELDS}, received_at, invalid_reason, true FROM ({VALIDATED_READINGS})
WHERE invalid_reason IS NOT NULL AND id NOT IN (SELECT original_id FROM ({AUDIT}))"""

FINISH_STOPPED_DELETE = (
    f"{READINGS} WHERE id NOT IN (SELECT original_id FROM ({AUDIT}))"
)

REFRESH_VALID_FLAGS = f"""
SELECT id, device_id, j.is_valid AS was_valid, invalid_reason IS NULL AS is_valid,
    j.is_valid IS DISTINCT FROM (invalid_reason IS NULL) AS changed
FROM ({VALIDATED_READINGS}) j"""

RESTORE_AUDITED_ROWS = f"""
WITH latest AS (
    SELECT * FROM ({AUDIT})
    QUALIFY row_number() OVER (PARTITION BY original_id ORDER BY id DESC) = 1
)
SELECT original_id AS id, {FIELDS}, received_at
FROM latest ANTI JOIN vehicle_telemetry USING ({FIELDS})
WHERE device_id IS NOT NULL AND date_time IS NOT NULL
    AND rpm BETWEEN 0 AND 16383 AND speed BETWEEN 0 AND 255
    AND coolant_temp BETWEEN -40 AND 215 AND engine_load BETWEEN 0 AND 100
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
    AND original_id NOT IN (SELECT t.id FROM vehicle_telemetry t)
QUALIFY row_number() OVER (PARTITION BY {FIELDS} ORDER BY original_id) = 1"""

EXPORT_ORDERED_SERIES = """
SELECT id, device_id, date_time,
    row_number() OVER (ORDER BY device_id NULLS LAST, date_time NULLS LAST, id) AS row_no,
    row_number() OVER (PARTITION BY device_id ORDER BY date_time NULLS LAST, id) AS series_no
FROM vehicle_telemetry"""
