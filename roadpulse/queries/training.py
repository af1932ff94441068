"""Queries that train new random forests.

They are meant for inspecting results, so they fit a small forest unless given a ``size``. The jobs
in ``roadpulse.plans`` default to the full-size forest.
"""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.models import detector, experiments
from roadpulse.models.bundle import load_bundle, save_bundle
from roadpulse.models.fitting import SMALL_FOREST, ForestParams, fit_forest
from roadpulse.operators.alerts import sensor_lookup_expr
from roadpulse.operators.features import (
    FEATURES,
    ordered_split,
    build_training_features,
)
from roadpulse.operators.frames import with_sql_columns, unpivot_sensors
from roadpulse.plans import chains, scoring, training
from roadpulse.schemas import SENSORS
from roadpulse.sources.fleet import read_table, table_path
from roadpulse.sources.workspace import new_folder

_READINGS_TABLE = "vehicle_telemetry"


def train_detector(
    spark: SparkSession, data_dir: str, size: ForestParams = SMALL_FOREST
) -> DataFrame:
    """Train and save a model bundle, and return each sensor's error metrics and threshold."""
    readings_path = table_path(data_dir, _READINGS_TABLE)
    bundle_path = new_folder(spark, "bundle")
    return training.train_detector(spark, readings_path, bundle_path, size).drop(
        "rolling_mae"
    )


def train_without_leak(
    spark: SparkSession, data_dir: str, size: ForestParams = SMALL_FOREST
) -> DataFrame:
    """Train like ``train_detector``, but exclude the target from rolling means to avoid leakage."""
    readings_path = table_path(data_dir, _READINGS_TABLE)
    bundle_path = new_folder(spark, "bundle")
    return training.train_detector(
        spark, readings_path, bundle_path, size, include_current=False
    )


def clean_train_score(
    spark: SparkSession, data_dir: str, size: ForestParams = SMALL_FOREST
) -> DataFrame:
    """Clean, train and score, and return the scoring result per vehicle and sensor."""
    out_dir = new_folder(spark, "clean-train-score")
    readings_path = table_path(data_dir, _READINGS_TABLE)
    scored = chains.clean_train_score(
        spark, readings_path, out_dir, run_id="first", size=size
    )
    sensor_rows = unpivot_sensors(
        scored,
        ["device_id"],
        telemetry_id="id",
        reading="{s}",
        predicted="{s}_pred",
        residual="{s}_residual",
    )
    with_thresholds = with_sql_columns(
        sensor_rows,
        threshold=sensor_lookup_expr(
            load_bundle(spark, f"{out_dir}/bundle").thresholds
        ),
    )
    return with_sql_columns(with_thresholds, flagged="residual > threshold")


def reload_bundle_predictions(
    spark: SparkSession, data_dir: str, size: ForestParams = SMALL_FOREST
) -> DataFrame:
    """Return a new bundle's test set predictions before and after a save/load round trip."""
    trained = detector.train_detector(
        read_table(spark, data_dir, _READINGS_TABLE), size
    )
    bundle_path = new_folder(spark, "bundle")
    save_bundle(trained.bundle, bundle_path)
    reloaded = load_bundle(spark, bundle_path)

    rename_map = {f"{sensor}_pred": f"{sensor}_before" for sensor in SENSORS}
    before = trained.bundle.forest.predict(trained.split.test, ["id", *FEATURES])
    after = reloaded.forest.predict(
        before.withColumnsRenamed(rename_map), ["id", *rename_map.values()]
    )
    sensor_rows = unpivot_sensors(
        after, ["id"], reading="{s}", predicted="{s}_before", again="{s}_pred"
    )
    return sensor_rows.selectExpr(
        "id",
        "sensor",
        "reading",
        "predicted",
        f"{sensor_lookup_expr(trained.bundle.thresholds)} AS threshold",
        "again AS reloaded_predicted",
        f"{sensor_lookup_expr(reloaded.thresholds)} AS reloaded_threshold",
        f"abs(reading - again) > {sensor_lookup_expr(reloaded.thresholds)} AS flagged",
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, size: ForestParams = SMALL_FOREST
) -> DataFrame:
    """Evaluate a challenger forest against a copy of the stored bundle and return the comparison."""
    active_bundle_path = new_folder(spark, "bundle")
    save_bundle(load_bundle(spark, data_dir), active_bundle_path)
    return training.retrain_and_promote(
        spark, table_path(data_dir, _READINGS_TABLE), active_bundle_path, size
    )


def backtest_weekly_retraining(
    spark: SparkSession, data_dir: str, size: ForestParams = SMALL_FOREST
) -> DataFrame:
    """Backtest a detector retrained every Monday over the latest three weeks."""
    return experiments.backtest_weekly_retraining(
        read_table(spark, data_dir, _READINGS_TABLE), size
    )


def tune_forest_depth(
    spark: SparkSession, data_dir: str, size: ForestParams = SMALL_FOREST
) -> DataFrame:
    """Return each sensor's validation error at depths 5, 10 and 15, with the best depth flagged."""
    return experiments.tune_forest_depth(
        read_table(spark, data_dir, _READINGS_TABLE), size
    )


def feature_importance(
    spark: SparkSession, data_dir: str, size: ForestParams = SMALL_FOREST
) -> DataFrame:
    """Fit a new forest and return its feature importances for each sensor."""
    split = ordered_split(
        build_training_features(read_table(spark, data_dir, _READINGS_TABLE))
    )
    forest = fit_forest(split.train, split.train_rows, size)
    return experiments.feature_importance(forest, split.train)


def train_device_models(
    spark: SparkSession, data_dir: str, size: ForestParams = SMALL_FOREST
) -> DataFrame:
    """Train and save a detector per vehicle, and return their error metrics and thresholds."""
    readings_path = table_path(data_dir, _READINGS_TABLE)
    models_path = new_folder(spark, "device-models")
    return training.train_device_models(spark, readings_path, models_path, size)


def score_with_device_models(
    spark: SparkSession, data_dir: str, size: ForestParams = SMALL_FOREST
) -> DataFrame:
    """Train and save a detector per vehicle, and use it to score that vehicle's latest reading."""
    readings_path = table_path(data_dir, _READINGS_TABLE)
    models_path = new_folder(spark, "device-models")
    training.train_device_models(spark, readings_path, models_path, size)
    return scoring.score_by_device(spark, readings_path, models_path).withColumnRenamed(
        "id", "telemetry_id"
    )
