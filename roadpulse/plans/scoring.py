"""Jobs that score readings with a saved model and raise alerts."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.models.bundle import load_bundle
from roadpulse.models.device_models import DeviceModels
from roadpulse.operators.alerts import alert_rows
from roadpulse.operators.recent import get_latest_features
from roadpulse.operators.tracks import resolve_series_keys
from roadpulse.reports.anomalies import fleet_status
from roadpulse.sources.locations import append_alerts, read_readings
from roadpulse.sources.tables import Table
from roadpulse.sources.workspace import materialize


def score_latest(
    spark: SparkSession, readings: str, bundle: str, alerts: str
) -> DataFrame:
    """Score each vehicle's latest complete reading and append alerts not already raised.

    Returns every scored vehicle, healthy or not, with its predictions and status line.
    """
    return _score_and_append_alerts(read_readings(spark, readings), bundle, alerts)


def score_fleet(
    spark: SparkSession, readings: str, bundle: str, alerts: str, status: str = ""
) -> DataFrame:
    """Score each vehicle's latest complete reading, append new alerts and return a fleet report.

    The report has one row per vehicle, most severe alerts first, and includes fleet totals. If
    ``status`` is given, the report overwrites the table at that path, keeping its order across files.
    """
    readings_df = read_readings(spark, readings)
    report = fleet_status(
        readings_df, _score_and_append_alerts(readings_df, bundle, alerts)
    )
    if status:
        Table(spark, status, schemas.STATUS_REPORT_SCHEMA).replace(report)
    return report


def backfill_alerts(
    spark: SparkSession, readings: str, bundle: str, alerts: str, by_track: bool = False
) -> None:
    """Score the full history and append an alert for each anomalous reading that lacks one.

    With by_track, vehicles sharing a device id are first split into tracks.
    """
    model = load_bundle(spark, bundle)
    readings_df, series_keys = resolve_series_keys(
        read_readings(spark, readings), by_track
    )
    append_alerts(
        alert_rows(model.score(model.features(readings_df, series_keys))),
        alerts,
        schemas.TIMESTAMPED_ALERTS_SCHEMA,
    )


def score_by_device(spark: SparkSession, readings: str, models: str) -> DataFrame:
    """Score the latest complete reading of each vehicle that has a per-device model."""
    latest_features = get_latest_features(read_readings(spark, readings))
    return DeviceModels.load(spark, models).score(latest_features)


def _score_and_append_alerts(
    readings: DataFrame, bundle: str, alerts: str
) -> DataFrame:
    scored = materialize(
        load_bundle(readings.sparkSession, bundle).score_latest(readings)
    )
    append_alerts(alert_rows(scored), alerts)
    return scored
