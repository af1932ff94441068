"""DuckDB SQL equivalents of the queries in ``roadpulse.queries.boxes``."""

from roadpulse.queries.cleaning_sql import validation_sql

_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_DISTINCT_EVENTS = "SELECT DISTINCT * FROM device_log"
_EVENT_COLUMNS = "device_id, boot_id, seq, uptime_ms"
_EVENT_WINDOW = "PARTITION BY device_id, boot_id ORDER BY uptime_ms, seq"


def _payload_byte_sql(index: int) -> str:
    return (
        f"try_cast('0x' || nullif(substr(hex(payload), {2 * index + 1}, 2), '') AS INT)"
    )


def _encode_record_sql(uptime_col: str) -> str:
    return f"""concat_ws(',',
        CASE WHEN fix AND length(gps_time) >= 14 THEN gps_time ELSE {uptime_col}::VARCHAR END,
        rpm, speed, coolant_temp, engine_load, latitude, longitude)"""


def _parse_satellite_time_sql(expr: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({expr}, '[0-9]{{14}}([.][0-9]{{1,3}})?') AND {expr} >= '0001'
        THEN try_strptime({expr}[1:14], '%Y%m%d%H%M%S')
            + to_milliseconds(rpad({expr}[16:], 3, '0')::INT) END"""


def parse_measurements_sql(start_index: int) -> str:
    """Return SQL that parses sensors and coordinates from list ``f``, starting at ``start_index``."""
    sensor_exprs = [
        f"CASE WHEN regexp_full_match(f[{i}], '-?[0-9]{{1,9}}') THEN f[{i}]::INT END AS {name}"
        for i, name in enumerate(
            ["rpm", "speed", "coolant_temp", "engine_load"], start_index
        )
    ]
    coordinate_exprs = [
        f"CASE WHEN regexp_full_match(f[{i}], '-?[0-9]+([.][0-9]+)?')"
        f" THEN f[{i}]::DOUBLE END AS {name}"
        for i, name in enumerate(["latitude", "longitude"], start_index + 4)
    ]
    return ", ".join(sensor_exprs + coordinate_exprs)


RECORD_VALUES = (
    f"{_parse_satellite_time_sql('f[1]')} AS date_time, {parse_measurements_sql(2)}"
)

DECODE_OBD_FRAMES = f"""
WITH frames AS (
    SELECT *, {_payload_byte_sql(2)} AS code, {_payload_byte_sql(3)} AS a, {_payload_byte_sql(4)} AS b
    FROM ({_DISTINCT_EVENTS}) WHERE kind = 'can' AND can_id = 2024
)
SELECT {_EVENT_COLUMNS},
    CASE code WHEN 12 THEN 'rpm' WHEN 13 THEN 'speed' WHEN 5 THEN 'coolant_temp'
        WHEN 4 THEN 'engine_load' END AS sensor,
    CASE code WHEN 12 THEN (256 * a + b) // 4 WHEN 13 THEN a WHEN 5 THEN a - 40
        WHEN 4 THEN 100 * a // 255 END AS value
FROM frames WHERE value IS NOT NULL"""

PARSE_GNSS_LINES = f"""
WITH reports AS (
    SELECT *, string_split(trim(substr(trim(line, {_WHITESPACE}), 10), {_WHITESPACE}) || ',,,,', ',') AS f
    FROM ({_DISTINCT_EVENTS}) WHERE kind = 'gnss' AND starts_with(trim(line, {_WHITESPACE}), '+CGNSINF:')
)
SELECT {_EVENT_COLUMNS}, f[2] = '1' AS fix, f[3] AS gps_time, f[4] AS latitude, f[5] AS longitude
FROM reports"""

SUPPLY_VOLTAGE = f"""
SELECT {_EVENT_COLUMNS}, adc * (3.3::DOUBLE / 1023) * 11 AS voltage, adc <= 324 AS power_fail
FROM ({_DISTINCT_EVENTS}) WHERE kind = 'power' AND adc IS NOT NULL"""


def _forward_fill_sql(expr: str, default: str, alias: str) -> str:
    return f"coalesce(last_value({expr} IGNORE NULLS) OVER ({_EVENT_WINDOW}), {default}) AS {alias}"


FORWARD_FILLED_STATE = f"""
SELECT {_EVENT_COLUMNS},
    {_forward_fill_sql("CASE WHEN sensor = 'rpm' THEN value END", "0", "rpm")},
    {_forward_fill_sql("CASE WHEN sensor = 'speed' THEN value END", "0", "speed")},
    {_forward_fill_sql("CASE WHEN sensor = 'coolant_temp' THEN value END", "0", "coolant_temp")},
    {_forward_fill_sql("CASE WHEN sensor = 'engine_load' THEN value END", "0", "engine_load")},
    {_forward_fill_sql("g.fix", "false", "fix")},
    {_forward_fill_sql("CASE WHEN g.fix THEN g.gps_time END", "''", "gps_time")},
    {_forward_fill_sql("CASE WHEN g.fix THEN g.latitude END", "'0'", "latitude")},
    {_forward_fill_sql("CASE WHEN g.fix THEN g.longitude END", "'0'", "longitude")},
    {_forward_fill_sql("p.power_fail", "false", "power_fail")}
FROM ({_DISTINCT_EVENTS})
LEFT JOIN ({DECODE_OBD_FRAMES}) USING ({_EVENT_COLUMNS})
LEFT JOIN ({PARSE_GNSS_LINES}) g USING ({_EVENT_COLUMNS})
LEFT JOIN ({SUPPLY_VOLTAGE}) p USING ({_EVENT_COLUMNS})"""

MINUTE_SNAPSHOTS = f"""
WITH ticks AS (
    SELECT device_id, boot_id, unnest(generate_series(60000, max(uptime_ms), 60000)) AS tick_ms
    FROM device_log GROUP BY device_id, boot_id
), moments AS (
    SELECT *, uptime_ms AS tick_ms FROM ({FORWARD_FILLED_STATE})
    QUALIFY seq = max(seq) OVER (PARTITION BY device_id, boot_id, uptime_ms)
), ages AS (
    SELECT device_id, boot_id, tick_ms, sensor, tick_ms - max(uptime_ms) AS age
    FROM ticks JOIN ({DECODE_OBD_FRAMES}) USING (device_id, boot_id)
    WHERE uptime_ms <= tick_ms GROUP BY 1, 2, 3, 4
), stalest AS (
    SELECT device_id, boot_id, tick_ms, max(age) AS stalest_ms FROM ages
    GROUP BY ALL HAVING count(*) = 4
)
SELECT device_id, boot_id, tick_ms, coalesce(rpm, 0) AS rpm, coalesce(speed, 0) AS speed,
    coalesce(coolant_temp, 0) AS coolant_temp, coalesce(engine_load, 0) AS engine_load,
    coalesce(fix, false) AS fix, coalesce(gps_time, '') AS gps_time,
    coalesce(latitude, '0') AS latitude, coalesce(longitude, '0') AS longitude,
    coalesce(power_fail, false) AS power_fail, stalest_ms
FROM ticks
LEFT JOIN stalest USING (device_id, boot_id, tick_ms)
ASOF LEFT JOIN moments USING (device_id, boot_id, tick_ms)"""

QUEUE_RECORDS = f"""
SELECT device_id, boot_id, tick_ms, split_part({_encode_record_sql("tick_ms")}, ',', 1) AS stamp,
    NOT fix OR length(gps_time) < 14 AS from_uptime, {_encode_record_sql("tick_ms")} AS record
FROM ({MINUTE_SNAPSHOTS}) WHERE NOT power_fail"""

DRIFTING_TIMER_RECORDS = f"""
WITH RECURSIVE marks AS (
    SELECT DISTINCT device_id, boot_id, 0::BIGINT AS save_no, 0::BIGINT AS uptime_ms FROM device_log
    UNION ALL
    SELECT device_id, boot_id, m.save_no + 1, min(e.uptime_ms)
    FROM marks m JOIN device_log e USING (device_id, boot_id)
    WHERE e.uptime_ms > m.uptime_ms + 60000 GROUP BY ALL
)
SELECT device_id, boot_id, save_no, seq, uptime_ms,
    CASE WHEN NOT power_fail THEN {_encode_record_sql("uptime_ms")} END AS record
FROM marks JOIN ({FORWARD_FILLED_STATE}) USING (device_id, boot_id, uptime_ms)
WHERE save_no > 0 QUALIFY seq = min(seq) OVER (PARTITION BY device_id, boot_id, save_no)"""

RECOVER_RECORD_TIMES = f"""
WITH anchors AS (
    SELECT *, {_parse_satellite_time_sql("gps_time")} AS clock FROM ({PARSE_GNSS_LINES})
    WHERE fix AND clock IS NOT NULL
)
SELECT device_id, boot_id, tick_ms, seq AS anchor_seq, tick_ms - uptime_ms AS offset_ms,
    clock + to_milliseconds(tick_ms - uptime_ms) AS date_time
FROM ({QUEUE_RECORDS}) LEFT JOIN anchors USING (device_id, boot_id) WHERE from_uptime
QUALIFY row_number() OVER (
    PARTITION BY device_id, boot_id, tick_ms ORDER BY abs(tick_ms - uptime_ms), uptime_ms, seq
) = 1"""

# Voltage samples with a run ID (spell): the count of earlier normal-voltage samples in the boot.
POWER_RUNS = f"""
SELECT *, count_if(NOT power_fail) OVER ({_EVENT_WINDOW}) - (NOT power_fail)::INT AS spell
FROM ({SUPPLY_VOLTAGE})"""

POWER_EPISODES = f"""
SELECT device_id, boot_id, first(seq ORDER BY uptime_ms, seq) AS start_seq,
    min(uptime_ms) AS start_ms, max(uptime_ms) FILTER (power_fail) AS last_low_ms,
    count(*) FILTER (power_fail) AS samples, min(voltage) AS min_voltage,
    max(uptime_ms) FILTER (NOT power_fail) AS recovered_ms,
    last_low_ms - start_ms > 5000 AS sustained
FROM ({POWER_RUNS}) GROUP BY device_id, boot_id, spell HAVING samples > 0"""

GNSS_OUTAGES = f"""
WITH spells AS (
    SELECT *, count_if(fix) OVER w - fix::INT AS spell,
        lag(latitude) OVER w AS latitude_before, lag(longitude) OVER w AS longitude_before
    FROM ({PARSE_GNSS_LINES}) WINDOW w AS ({_EVENT_WINDOW})
)
SELECT device_id, boot_id, first(seq ORDER BY uptime_ms, seq) AS start_seq,
    min(uptime_ms) AS start_ms, count(*) FILTER (NOT fix) AS reports,
    max(uptime_ms) FILTER (fix) AS regained_ms, spell = 0 AS cold_start,
    first(latitude_before ORDER BY uptime_ms, seq) AS last_latitude,
    first(longitude_before ORDER BY uptime_ms, seq) AS last_longitude
FROM spells GROUP BY device_id, boot_id, spell HAVING reports > 0"""

BOOT_HEALTH = f"""
WITH volume AS (
    SELECT device_id, boot_id, count(DISTINCT seq) AS events,
        count(*) - count(DISTINCT seq) AS repeated_rows, max(uptime_ms) AS last_uptime_ms
    FROM device_log GROUP BY ALL
), sensors AS (
    SELECT device_id, boot_id, sum(n)::BIGINT AS frames,
        CASE WHEN count(*) = 4 THEN max(ready) END AS sensors_ready_ms
    FROM (
        SELECT device_id, boot_id, sensor, count(*) AS n, min(uptime_ms) AS ready
        FROM ({DECODE_OBD_FRAMES}) GROUP BY ALL
    ) GROUP BY ALL
), fixes AS (
    SELECT device_id, boot_id, min(uptime_ms) AS first_fix_ms
    FROM ({PARSE_GNSS_LINES}) WHERE fix GROUP BY ALL
), minutes AS (
    SELECT device_id, boot_id, count(*) AS taken, count(*) FILTER (power_fail) AS low
    FROM ({MINUTE_SNAPSHOTS}) GROUP BY ALL
), losses AS (
    SELECT device_id, boot_id, count(*) AS lost FROM ({POWER_EPISODES}) WHERE sustained GROUP BY ALL
)
SELECT volume.*, coalesce(frames, 0) AS decoded_frames, sensors_ready_ms, first_fix_ms,
    coalesce(taken, 0) AS ticks, coalesce(low, 0) AS low_power_ticks,
    coalesce(lost, 0) AS sustained_episodes
FROM volume
LEFT JOIN sensors USING (device_id, boot_id) LEFT JOIN fixes USING (device_id, boot_id)
LEFT JOIN minutes USING (device_id, boot_id) LEFT JOIN losses USING (device_id, boot_id)"""

CAN_FRAME_CENSUS = f"""
SELECT can_id, {_payload_byte_sql(1)} AS mode_byte, {_payload_byte_sql(2)} AS code_byte, count(*) AS frames,
    count(DISTINCT device_id) AS devices, count(value) AS decoded_frames
FROM ({_DISTINCT_EVENTS}) LEFT JOIN ({DECODE_OBD_FRAMES}) USING ({_EVENT_COLUMNS})
WHERE kind = 'can' GROUP BY ALL"""

MINUTE_SENSOR_EXTREMES = f"""
SELECT device_id, boot_id, greatest(ceil(uptime_ms / 60000), 1)::BIGINT * 60000 AS tick_ms, sensor,
    count(*) AS frames, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, last(value ORDER BY uptime_ms, seq) AS sampled_value
FROM ({DECODE_OBD_FRAMES}) GROUP BY ALL"""

COLLECT_PAYLOADS = f"""
SELECT device_id, (n - 1) // 10 AS batch_no, count(*)::INT AS record_count,
    '[' || string_agg('"' || record || '"', ',' ORDER BY n) || ']' AS payload
FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY boot_id, tick_ms) AS n
    FROM ({QUEUE_RECORDS})
) GROUP BY ALL"""

QUEUED_RECORDS = f"""
SELECT line_id, device_id, trim(line, {_WHITESPACE}) AS record FROM queue_lines WHERE record <> ''"""

DRAIN_QUEUE = f"""
SELECT device_id, (n - 1) // 10 AS batch_no, count(*)::INT AS record_count,
    min(line_id) AS first_line_id, max(line_id) AS last_line_id,
    '[' || string_agg('"' || record || '"', ',' ORDER BY n) || ']' AS payload
FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY line_id) AS n
    FROM ({QUEUED_RECORDS})
) GROUP BY ALL"""

LOG_TO_CLEAN_READINGS = validation_sql(
    f"""SELECT device_id, boot_id, tick_ms, {RECORD_VALUES}
    FROM (SELECT *, string_split(record, ',') AS f FROM ({QUEUE_RECORDS}))""",
    "boot_id, tick_ms",
)
