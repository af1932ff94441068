"""Jobs that train or update the model bundle used for scoring."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roadpulse.models import detector, device_models
from roadpulse.models.bundle import load_bundle, save_bundle
from roadpulse.models.fitting import FULL_FOREST, ForestParams
from roadpulse.operators.alerts import sensor_lookup_expr
from roadpulse.operators.features import ordered_split, build_training_features
from roadpulse.operators.tracks import resolve_series_keys
from roadpulse.reports.calibration import holdout_error
from roadpulse.sources.locations import read_readings
from roadpulse.sources.workspace import materialize


def train_detector(
    spark: SparkSession,
    readings: str,
    bundle: str,
    size: ForestParams = FULL_FOREST,
    include_current: bool = True,
    by_track: bool = False,
) -> DataFrame:
    """Fit the sensor models and alert thresholds, and publish them as the model bundle.

    With include_current=False, rolling means exclude the value being predicted, which avoids
    target leakage in both the error metrics and the predictions for spikes. With by_track, vehicles
    sharing a device id are split first, so lags never cross vehicles. Returns one row per sensor.
    """
    readings_df, series_keys = resolve_series_keys(
        read_readings(spark, readings), by_track
    )
    training_result = detector.train_detector(
        readings_df, size, include_current, series_keys
    )
    save_bundle(training_result.bundle, bundle)
    return training_result.report


def recalibrate(
    spark: SparkSession, readings: str, bundle: str, new_bundle: str
) -> DataFrame:
    """Recompute thresholds from a saved forest's training-set residuals, without retraining.

    ``new_bundle`` may be the same path as ``bundle``. Nothing is published if the training set is empty.
    """
    current_bundle = load_bundle(spark, bundle)
    split = ordered_split(
        build_training_features(
            read_readings(spark, readings), current_bundle.include_current
        )
    )
    predictions = materialize(current_bundle.forest.predict(split.train, keep=[]))
    report = materialize(detector.compute_residual_thresholds(predictions))
    if split.train_rows:
        save_bundle(
            replace(current_bundle, thresholds=detector.collect_thresholds(report)),
            new_bundle,
        )
    return report.withColumnRenamed("size", "train_rows")


def retrain_and_promote(
    spark: SparkSession, readings: str, bundle: str, size: ForestParams = FULL_FOREST
) -> DataFrame:
    """Retrain and promote the new bundle only if no sensor's test-set MAE regresses."""
    current_bundle = load_bundle(spark, bundle)
    candidate = detector.train_detector(
        read_readings(spark, readings), size, current_bundle.include_current
    )
    current_errors = holdout_error(candidate.split, current_bundle.forest).selectExpr(
        "sensor", "mae AS stored_mae"
    )
    comparison = materialize(candidate.report.join(current_errors, "sensor"))
    should_promote = comparison.filter("mae > stored_mae").isEmpty()
    if should_promote:
        save_bundle(candidate.bundle, bundle)
    return comparison.selectExpr(
        "sensor",
        *size.columns,
        "test_rows",
        "baseline_mae",
        "stored_mae",
        "mae AS new_mae",
        f"{should_promote} AS promoted",
        "threshold AS new_threshold",
        f"{sensor_lookup_expr(load_bundle(spark, bundle).thresholds)} AS active_threshold",
    )


def train_device_models(
    spark: SparkSession,
    readings: str,
    models: str,
    size: ForestParams = FULL_FOREST,
    min_history: int = device_models.MIN_HISTORY,
) -> DataFrame:
    """Train and publish a detector for each vehicle that has enough training rows."""
    trained_models, report = device_models.train_device_models(
        read_readings(spark, readings), size, min_history
    )
    trained_models.save(models)
    return report
