"""DuckDB SQL equivalents of the queries in ``roadpulse.queries.scoring``."""

from roadpulse.queries.cleaning_sql import READINGS

_SENSORS = ("rpm", "speed", "coolant_temp", "engine_load")
_FEATURES = [f"{s}_{f}" for s in _SENSORS for f in ("lag1", "lag2", "rolling_mean_5")]
_FEATURES += ["hour", "dayofweek", "latitude", "longitude"]


def _format_per_sensor(template: str, separator: str = ", ") -> str:
    return separator.join(
        template.format(s=sensor, n=i) for i, sensor in enumerate(_SENSORS, 1)
    )


def features(readings_sql: str, partition_by: str = "device_id") -> str:
    """Return SQL that builds features per ``partition_by`` group and drops rows with nulls."""
    window_exprs = _format_per_sensor(
        "lag({s}) OVER w AS {s}_lag1, lag({s}, 2) OVER w AS {s}_lag2,"
        " avg({s}) OVER (w ROWS 4 PRECEDING) AS {s}_rolling_mean_5"
    )
    return f"""
    SELECT * FROM (
        SELECT id, {partition_by}, date_time, {_format_per_sensor("{s}")}, {window_exprs}, hour(date_time)::INT AS hour,
            (isodow(date_time) - 1)::INT AS dayofweek, latitude, longitude
        FROM ({readings_sql}) WINDOW w AS (PARTITION BY {partition_by} ORDER BY date_time NULLS LAST, id)
    ) WHERE COLUMNS(*) IS NOT NULL"""


def latest(source_sql: str, partition_by: str = "device_id") -> str:
    """Return SQL that selects the latest row in each partition."""
    return f"""
    SELECT * FROM ({source_sql})
    QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY date_time DESC, id DESC) = 1"""


def _tree_paths_sql(features_sql: str) -> str:
    """Return CTEs defining ``inputs`` and ``paths``, the nodes each input visits in each tree."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS input FROM ({features_sql})),
    cells AS MATERIALIZED (
        SELECT input, unnest({_FEATURES}) AS feature,
            unnest([{", ".join(_FEATURES)}]::DOUBLE[]) AS observed
        FROM inputs
    ), tree_nodes AS MATERIALIZED (
        SELECT tree_id, (generate_subscripts(nodes, 1) - 1)::INT AS node,
            unnest(nodes, recursive := true)
        FROM model_trees
    ), paths AS (
        SELECT input, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node,
            NULL::INT AS parent
        FROM inputs
        UNION ALL
        SELECT input, tree_id, CASE WHEN observed <= cut THEN low ELSE high END, node
        FROM paths JOIN tree_nodes USING (tree_id, node) LEFT JOIN cells USING (input, feature)
        WHERE cut IS NOT NULL
    )"""


def predicted(features_sql: str) -> str:
    """Return SQL that adds each sensor's prediction and residual to the feature rows."""
    return f"""{_tree_paths_sql(features_sql)}
    SELECT * EXCLUDE (input), {_format_per_sensor("abs({s} - {s}_pred) AS {s}_residual")}
    FROM inputs JOIN (
        SELECT input, {_format_per_sensor("sum({s}) / count(*) AS {s}_pred")}
        FROM paths JOIN tree_nodes USING (tree_id, node) WHERE feature IS NULL GROUP BY input
    ) USING (input)"""


def _sensor_errors_sql(features_sql: str) -> str:
    """Return SQL that unpivots predictions by sensor and joins the saved thresholds."""
    return f"""
    SELECT *, abs(reading - prediction) AS residual, residual > threshold AS flagged
    FROM (
        SELECT *, unnest({list(_SENSORS)}) AS sensor, unnest([{_format_per_sensor("{n}")}]) AS sensor_no,
            unnest([{_format_per_sensor("{s}")}]::DOUBLE[]) AS reading,
            unnest([{_format_per_sensor("{s}_pred")}]) AS prediction
        FROM ({predicted(features_sql)})
    ) JOIN model_thresholds USING (sensor)"""


def scored(features_sql: str, partition_by: str = "device_id") -> str:
    """Return SQL that computes the anomaly score, alert message and status of each feature row."""
    return f"""
    SELECT *, coalesce('ALERTA GERADO PARA ' || device_id || ': ' || alert_message,
        'Nenhuma anomalia detectada para ' || device_id || '.') AS status
    FROM (
        SELECT id AS telemetry_id, {partition_by}, date_time, 'ANOMALIA_RANDOM_FOREST' AS alert_type,
            bool_or(flagged) AS is_anomalous,
            max(CASE WHEN threshold = 0 THEN 'inf' ELSE residual / threshold END)
                FILTER (flagged) AS anomaly_score,
            string_agg(printf('%s anormal: valor real=%.2f, valor esperado=%.2f, desvio=%.2f',
                sensor, reading, prediction, residual), ' | ' ORDER BY sensor_no)
                FILTER (flagged) AS alert_message
        FROM ({_sensor_errors_sql(features_sql)}) GROUP BY ALL
    )"""


SCORING_FEATURES = features(READINGS)
TRAINING_FEATURES = features(
    f"{READINGS} WHERE is_valid AND {_format_per_sensor('{s} IS NOT NULL', ' AND ')}"
)

SPLIT_FEATURES = f"""
SELECT *, row_number() OVER (ORDER BY device_id, date_time, id) AS row_no,
    CASE WHEN row_no > count(*) OVER () - ceil(count(*) OVER () / 5)
        THEN 'test' ELSE 'train' END AS subset
FROM ({TRAINING_FEATURES})"""

SENSOR_ERRORS = _sensor_errors_sql(SCORING_FEATURES)
LATEST_SCORES = scored(latest(SCORING_FEATURES))

ORDERED_SPLIT = f"SELECT id, device_id, row_no, subset FROM ({SPLIT_FEATURES})"

PREDICT_SENSORS = f"""
SELECT id, device_id, date_time, {_format_per_sensor("{s}_pred, {s}_residual")}
FROM ({predicted(SCORING_FEATURES)})"""

SCORE_LATEST_READINGS = f"""
SELECT device_id, telemetry_id, is_anomalous, anomaly_score, alert_message, status
FROM ({LATEST_SCORES})"""

FLEET_STATUS_REPORT = f"""
SELECT row_number() OVER (ORDER BY state, anomaly_score DESC, device_id) AS line_no, *,
    count(*) FILTER (state = 'alert') OVER () AS alert_devices,
    count(*) FILTER (state = 'normal') OVER () AS normal_devices,
    count(*) FILTER (state = 'unscored') OVER () AS unscored_devices
FROM (
    SELECT device_id, CASE WHEN is_anomalous THEN 'alert' WHEN NOT is_anomalous THEN 'normal'
        ELSE 'unscored' END AS state, telemetry_id, anomaly_score, status
    FROM (SELECT DISTINCT device_id FROM vehicle_telemetry WHERE device_id IS NOT NULL)
    LEFT JOIN ({LATEST_SCORES}) USING (device_id)
)"""

APPEND_NEW_ALERTS = f"""
SELECT *, false AS is_new FROM vehicle_alerts
UNION ALL
SELECT telemetry_id, device_id, alert_type, alert_message, anomaly_score, true
FROM ({LATEST_SCORES}) ANTI JOIN vehicle_alerts USING (telemetry_id, alert_type)
WHERE is_anomalous"""

BACKFILL_ALERTS = f"""
SELECT telemetry_id, device_id, date_time, alert_type, alert_message, anomaly_score
FROM ({scored(SCORING_FEATURES)}) WHERE is_anomalous"""

HOLDOUT_ERROR = f"""
SELECT sensor, count(*) AS test_rows, avg(residual) AS mae, max(residual) AS max_error,
    avg(abs(reading - [{_format_per_sensor("{s}_lag1")}][sensor_no])) AS previous_mae
FROM ({_sensor_errors_sql(f"SELECT * FROM ({SPLIT_FEATURES}) WHERE subset = 'test'")}) GROUP BY sensor"""

RESIDUAL_THRESHOLDS = f"""
SELECT sensor, count(*) AS train_rows, quantile_cont(residual, 0.995) AS threshold
FROM ({_sensor_errors_sql(SPLIT_FEATURES)}) WHERE subset = 'train' GROUP BY sensor"""

THRESHOLD_SWEEP = f"""
WITH errors AS MATERIALIZED (
    SELECT sensor, subset, device_id, residual FROM ({_sensor_errors_sql(SPLIT_FEATURES)})
), levels AS (
    SELECT sensor, unnest([900, 950, 990, 995, 999]) AS per_mille,
        unnest(quantile_cont(residual, [0.9, 0.95, 0.99, 0.995, 0.999])) AS threshold
    FROM errors WHERE subset = 'train' GROUP BY sensor
)
SELECT sensor, per_mille, threshold, count(*) AS test_rows,
    count(*) FILTER (residual > threshold) AS test_over,
    count(DISTINCT device_id) FILTER (residual > threshold) AS devices_over
FROM errors JOIN levels USING (sensor) WHERE subset = 'test' GROUP BY ALL"""

DEVICE_THRESHOLDS = f"""
SELECT device_id, sensor, count(*) AS readings, count(*) >= 200 AS own,
    CASE WHEN count(*) >= 200 THEN quantile_cont(residual, 0.995) ELSE max(e.threshold) END
    AS threshold
FROM ({SENSOR_ERRORS}) e GROUP BY device_id, sensor"""

DAILY_RESIDUAL_DRIFT = f"""
SELECT *, flagged / readings AS flagged_share,
    sum(flagged) OVER week / sum(readings) OVER week AS flagged_share_7d
FROM (
    SELECT date_time::DATE AS reading_date, sensor, count(*) AS readings, avg(residual) AS mae,
        avg(reading - prediction) AS bias, count(*) FILTER (e.flagged) AS flagged
    FROM ({SENSOR_ERRORS}) e GROUP BY ALL
) WINDOW week AS (PARTITION BY sensor ORDER BY reading_date RANGE INTERVAL 6 DAYS PRECEDING)"""

_SPIKE_OFFSET = "CASE WHEN spiked = '{s}' THEN factor * spike ELSE 0 END"
_SPIKED_FEATURES = f"""
SELECT * REPLACE (
    {_format_per_sensor("{s} + " + _SPIKE_OFFSET + " AS {s}")},
    {_format_per_sensor("({s}_sum + " + _SPIKE_OFFSET + ") / {s}_count AS {s}_rolling_mean_5")})
FROM ({latest(SCORING_FEATURES)})
JOIN (
    SELECT id, {_format_per_sensor("sum({s}) OVER w AS {s}_sum, count({s}) OVER w AS {s}_count")}
    FROM vehicle_telemetry
    WINDOW w AS (PARTITION BY device_id ORDER BY date_time NULLS LAST, id ROWS 4 PRECEDING)
) USING (id)
JOIN (
    SELECT id, sensor AS spiked, threshold AS spike, prediction AS unspiked,
        unnest([1, 2, 4]) AS factor
    FROM ({_sensor_errors_sql(latest(SCORING_FEATURES))})
    QUALIFY NOT bool_or(flagged) OVER (PARTITION BY id)
) USING (id)"""

PLANTED_SPIKE_RECALL = f"""
SELECT sensor, factor, count(*) AS trials, count(*) FILTER (flagged) AS detected,
    detected / trials AS recall, avg(prediction - unspiked) AS mean_shift
FROM ({_sensor_errors_sql(_SPIKED_FEATURES)}) WHERE sensor = spiked GROUP BY sensor, factor"""

SCORING_COVERAGE = f"""
SELECT device_id, readings, coalesce(complete, 0) AS complete_readings, newest_time, scored_id,
    scored_time, (epoch_us(newest_time) - epoch_us(scored_time)) / 1e6 AS behind_seconds
FROM (
    SELECT device_id, count(*) AS readings, max(date_time) AS newest_time
    FROM vehicle_telemetry WHERE device_id IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT device_id, count(*) AS complete, last(id ORDER BY date_time, id) AS scored_id,
        max(date_time) AS scored_time
    FROM ({SCORING_FEATURES}) GROUP BY ALL
) USING (device_id)"""

_DAILY_RUN_KEY = "device_id, run_date"
_READINGS_AS_OF_RUN = f"""
SELECT * FROM ({READINGS})
JOIN (SELECT DISTINCT device_id, received_at::DATE AS run_date FROM vehicle_telemetry)
USING (device_id) WHERE received_at::DATE <= run_date"""

REPLAY_DAILY_SCORING = f"""
SELECT device_id, run_date, telemetry_id, is_anomalous, anomaly_score,
    is_anomalous AND count_if(is_anomalous) OVER (PARTITION BY telemetry_id ORDER BY run_date) = 1
    AS is_new_alert
FROM ({scored(latest(features(_READINGS_AS_OF_RUN, _DAILY_RUN_KEY), _DAILY_RUN_KEY), _DAILY_RUN_KEY)})"""

ANOMALY_EPISODES = f"""
WITH marked AS (
    SELECT *, coalesce(lag(flagged) OVER w
        AND date_time <= lag(date_time) OVER w + INTERVAL 300 SECONDS, false) AS continues
    FROM ({SENSOR_ERRORS}) WINDOW w AS (PARTITION BY device_id, sensor ORDER BY date_time, id)
), numbered AS (
    SELECT *, count_if(NOT continues)
        OVER (PARTITION BY device_id, sensor ORDER BY date_time, id) AS episode
    FROM marked WHERE flagged
)
SELECT device_id, sensor, first(id ORDER BY date_time, id) AS first_id,
    min(date_time) AS start_time, max(date_time) AS end_time, count(*) AS readings,
    max(residual) AS peak_residual
FROM numbered GROUP BY device_id, sensor, episode"""

WEEKLY_WORST_DEVICES = f"""
SELECT week_start, row_number() OVER (
        PARTITION BY week_start ORDER BY anomalous DESC, readings, device_id)::INT AS place,
    device_id, readings, anomalous, worst_score
FROM (
    SELECT date_trunc('week', date_time)::DATE AS week_start, device_id, count(*) AS readings,
        count(anomaly_score) AS anomalous, max(anomaly_score) AS worst_score
    FROM ({scored(SCORING_FEATURES)}) GROUP BY ALL
) WHERE anomalous > 0 QUALIFY place <= 10"""

_FLAGGED_SENSORS = (
    f"SELECT * FROM ({_sensor_errors_sql(latest(SCORING_FEATURES))}) WHERE flagged"
)

EXPLAIN_ALERTS = f"""{_tree_paths_sql(_FLAGGED_SENSORS)},
steps AS (
    SELECT input, above.feature,
        [{_format_per_sensor("below.{s} - coalesce(above.{s}, 0)")}][sensor_no] AS credit
    FROM paths JOIN inputs USING (input)
    JOIN tree_nodes below ON below.tree_id = paths.tree_id AND below.node = paths.node
    LEFT JOIN tree_nodes above ON above.tree_id = paths.tree_id AND above.node = paths.parent
), credits AS (
    SELECT input, feature, sum(credit) / (SELECT count(*) FROM model_trees) AS credit
    FROM steps GROUP BY input, feature
)
SELECT id AS telemetry_id, device_id, sensor, feature, base_value,
    coalesce(credit, 0) AS contribution
FROM inputs JOIN cells USING (input) LEFT JOIN credits USING (input, feature)
JOIN (SELECT input, credit AS base_value FROM credits WHERE feature IS NULL) USING (input)"""
