"""Queries for feature engineering and anomaly scoring with the saved random forest."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.models.bundle import load_bundle
from roadpulse.models.forest import Forest
from roadpulse.operators import features
from roadpulse.operators.frames import with_sql_columns
from roadpulse.operators.joins import look_up
from roadpulse.plans import scoring, training
from roadpulse.reports import anomalies, calibration
from roadpulse.schemas import ALERT_KEY, SENSORS
from roadpulse.sources.fleet import copy_table, read_table, table_path
from roadpulse.sources.tables import Table
from roadpulse.sources.workspace import materialize, new_folder

_READINGS_TABLE = "vehicle_telemetry"


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, with 16 features and four targets per usable reading."""
    return features.build_training_features(_load_readings(spark, data_dir))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for every complete reading from its vehicle's unfiltered history."""
    return features.build_scoring_features(_load_readings(spark, data_dir))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row number and train/test assignment of each row in the training table."""
    split = features.ordered_split(
        training_features(spark, data_dir).select(*features.READING_KEY)
    )
    subset_expr = f"IF(row_no > {split.train_rows}, 'test', 'train') AS subset"
    return split.places.selectExpr("id", "device_id", "row_no", subset_expr)


def predict_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's prediction and residual for every complete reading."""
    predictions_df = _load_forest(spark, data_dir).predict(
        scoring_features(spark, data_dir)
    )
    columns = (
        f"{sensor}_{suffix}" for sensor in SENSORS for suffix in ("pred", "residual")
    )
    return predictions_df.select(*features.READING_KEY, *columns)


def score_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vehicle's latest complete reading and return the results."""
    readings_path = table_path(data_dir, _READINGS_TABLE)
    scored_df = scoring.score_latest(
        spark, readings_path, data_dir, new_folder(spark, "alerts")
    )
    return scored_df.selectExpr(
        "device_id",
        "id AS telemetry_id",
        "is_anomalous",
        "anomaly_score",
        "alert_message",
        "status",
    )


def fleet_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the fleet and return the published status report, with one row per vehicle."""
    output_dir = new_folder(spark, "status")
    status_table = Table(spark, f"{output_dir}/status", schemas.STATUS_REPORT_SCHEMA)
    readings_path = table_path(data_dir, _READINGS_TABLE)
    scoring.score_fleet(
        spark, readings_path, data_dir, f"{output_dir}/alerts", status_table.path
    )
    return status_table.read()


def recheck_shared_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings from shared device IDs with lags computed per device, then per track."""
    return anomalies.recheck_shared_alerts(
        _load_readings(spark, data_dir), load_bundle(spark, data_dir)
    )


def append_new_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new alerts to a copy of the alerts table and return it with an ``is_new`` flag."""
    copy_path = copy_table(
        spark, data_dir, "vehicle_alerts", new_folder(spark, "alerts")
    )
    scoring.score_latest(
        spark, table_path(data_dir, _READINGS_TABLE), data_dir, copy_path
    )
    updated_df = Table(spark, copy_path, schemas.ALERTS_SCHEMA).read()
    original_table = Table(
        spark, table_path(data_dir, "vehicle_alerts"), schemas.ALERTS_SCHEMA
    )
    new_keys_df = original_table.without_stored(
        updated_df.select(*ALERT_KEY).distinct(), ALERT_KEY
    )
    flagged_df = look_up(
        updated_df,
        materialize(with_sql_columns(new_keys_df, is_new="true")),
        ALERT_KEY,
        "left",
    )
    return flagged_df.selectExpr(*updated_df.columns, "is_new IS NOT NULL AS is_new")


def backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history and return the alerts that were written."""
    alerts_table = Table(
        spark, new_folder(spark, "alerts"), schemas.TIMESTAMPED_ALERTS_SCHEMA
    )
    scoring.backfill_alerts(
        spark, table_path(data_dir, _READINGS_TABLE), data_dir, alerts_table.path
    )
    return alerts_table.read().select(
        "telemetry_id",
        "device_id",
        "date_time",
        "alert_type",
        "alert_message",
        "anomaly_score",
    )


def holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's error on the test set."""
    split = features.ordered_split(training_features(spark, data_dir))
    return calibration.holdout_error(split, _load_forest(spark, data_dir))


def residual_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the saved model into a new bundle and return its thresholds."""
    readings_path = table_path(data_dir, _READINGS_TABLE)
    return training.recalibrate(
        spark, readings_path, data_dir, new_folder(spark, "bundle")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test rows and vehicles flagged at each of five threshold quantiles."""
    split = features.ordered_split(training_features(spark, data_dir))
    return calibration.threshold_sweep(split, _load_forest(spark, data_dir))


def approx_residual_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate residual thresholds over the full scored history."""
    return calibration.approx_residual_thresholds(predict_sensors(spark, data_dir))


def clipped_residual_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual limits for normal readings, clipping outliers from the history."""
    predictions_df = _load_forest(spark, data_dir).predict(
        scoring_features(spark, data_dir), keep=[]
    )
    return calibration.clipped_residual_limits(predictions_df)


def device_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute thresholds for each vehicle from its own residuals."""
    return calibration.device_thresholds(
        _load_readings(spark, data_dir), load_bundle(spark, data_dir)
    )


def daily_residual_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's daily error, bias and alert rate."""
    bundle = load_bundle(spark, data_dir)
    return calibration.daily_residual_drift(_load_readings(spark, data_dir), bundle)


def planted_spike_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved model's recall on synthetic spikes injected into each sensor."""
    bundle = load_bundle(spark, data_dir)
    return calibration.planted_spike_recall(_load_readings(spark, data_dir), bundle)


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which vehicles are scored on stale data or never scored."""
    return anomalies.scoring_coverage(_load_readings(spark, data_dir))


def replay_daily_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a nightly scoring run over the historical readings."""
    return anomalies.replay_daily_scoring(
        _load_readings(spark, data_dir), load_bundle(spark, data_dir)
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalous readings into episodes per vehicle and sensor."""
    return anomalies.anomaly_episodes(
        _load_readings(spark, data_dir), load_bundle(spark, data_dir)
    )


def weekly_worst_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten vehicles by number of anomalous readings."""
    return anomalies.weekly_worst_devices(
        _load_readings(spark, data_dir), load_bundle(spark, data_dir)
    )


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the prediction for every current alert."""
    return anomalies.explain_alerts(
        _load_readings(spark, data_dir), load_bundle(spark, data_dir)
    )


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, _READINGS_TABLE)


def _load_forest(spark: SparkSession, data_dir: str) -> Forest:
    return Forest(read_table(spark, data_dir, "model_trees"))
