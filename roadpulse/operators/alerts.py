"""Derive anomaly flags, scores and alert messages from predictions."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import DataFrame

from roadpulse.functions.sql import any_of, double_literal, comma_separated, quote
from roadpulse.operators.frames import with_sql_columns

# The alert type and message templates are persisted and read by other tools. Do not change them.
ALERT_TYPE = "ANOMALIA_RANDOM_FOREST"
ALERT_CLAUSE = (
    "{sensor} anormal: valor real={real}, valor esperado={expected}, desvio={deviation}"
)
CLAUSE_SEPARATOR = " | "
ALERTED_STATUS = "ALERTA GERADO PARA {device}: {message}"
HEALTHY_STATUS = "Nenhuma anomalia detectada para {device}."


def flag_anomalies(
    predictions: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Flag anomalies in rows that have each sensor's prediction and residual.

    Adds ``<sensor>_flagged`` for a residual strictly above its threshold, and ``is_anomalous``
    if any is. ``anomaly_score`` is the largest ratio of a flagged residual to its threshold, and
    ``alert_message`` has one clause per flagged sensor; both are null for a healthy row.
    ``status`` is an operator-facing message in either case.
    """
    flagged_df = with_sql_columns(
        predictions,
        **{
            f"{s}_flagged": f"{s}_residual > {double_literal(t)}"
            for s, t in thresholds.items()
        },
    )
    is_anomalous = any_of(f"{s}_flagged" for s in thresholds)
    ratios = comma_separated(
        f"IF({s}_flagged, {_residual_ratio_expr(s, t)}, NULL)"
        for s, t in thresholds.items()
    )
    clauses = comma_separated(
        f"IF({s}_flagged, {_alert_clause_expr(s)}, NULL)" for s in thresholds
    )
    scored_df = with_sql_columns(
        flagged_df,
        is_anomalous=is_anomalous,
        anomaly_score=f"greatest({ratios})",
        alert_message=f"IF({is_anomalous}, concat_ws({quote(CLAUSE_SEPARATOR)}, {clauses}), NULL)",
    )
    alert_status = _format_template_expr(
        ALERTED_STATUS, device="device_id", message="alert_message"
    )
    healthy_status = _format_template_expr(HEALTHY_STATUS, device="device_id")
    return with_sql_columns(
        scored_df, status=f"IF(is_anomalous, {alert_status}, {healthy_status})"
    )


def alert_rows(scored: DataFrame) -> DataFrame:
    """Filter to anomalous rows and add the alert table's columns."""
    return with_sql_columns(
        scored.filter("is_anomalous"), telemetry_id="id", alert_type=quote(ALERT_TYPE)
    )


def sensor_lookup_expr(values: Mapping[str, float]) -> str:
    """Return a SQL expression that looks up a row's ``sensor`` in ``values``."""
    return f"map({comma_separated(f'{quote(s)}, {double_literal(v)}' for s, v in values.items())})[sensor]"


def _residual_ratio_expr(sensor: str, threshold: float) -> str:
    return (
        f"{sensor}_residual / {double_literal(threshold)}"
        if threshold
        else double_literal(float("inf"))
    )


def _alert_clause_expr(sensor: str) -> str:
    columns = {
        "real": sensor,
        "expected": f"{sensor}_pred",
        "deviation": f"{sensor}_residual",
    }
    # Unlike format_string, format_number rounds the double's exact value, with ties to even.
    rounded = {
        name: f"format_number(double({col}), '0.00')" for name, col in columns.items()
    }
    return _format_template_expr(ALERT_CLAUSE, sensor=quote(sensor), **rounded)


def _format_template_expr(template: str, **fields: str) -> str:
    """Return SQL that fills each template placeholder with its expression from ``fields``."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts += [quote(text), fields[name]] if name else [quote(text)]
    return f"concat({comma_separated(parts)})"
