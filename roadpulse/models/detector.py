"""Train the fleet-wide anomaly detector: a forest with thresholds calibrated on its residuals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadpulse.models.bundle import ModelBundle
from roadpulse.models.fitting import FULL_FOREST, ForestParams, fit_forest
from roadpulse.operators.features import (
    BY_DEVICE,
    ROLLING_MEAN,
    TrainTestSplit,
    ordered_split,
    build_training_features,
)
from roadpulse.operators.frames import unpivot_sensors, summarize
from roadpulse.operators.joins import look_up
from roadpulse.operators.quantiles import exact_quantiles
from roadpulse.schemas import SENSORS
from roadpulse.sources.workspace import materialize

# Quantile of the training residuals used as the alert threshold.
THRESHOLD_QUANTILE = 0.995


@dataclass(frozen=True)
class Detector:
    """A trained bundle, its train/test split, and an evaluation report with one row per sensor."""

    bundle: ModelBundle
    split: TrainTestSplit
    report: DataFrame


def compute_residual_thresholds(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the group ``size`` and residual ``threshold`` per key and ``sensor``.

    ``predictions`` is read twice and should be materialized.
    """
    residuals = unpivot_sensors(predictions, keys, residual="{s}_residual")
    quantiles = exact_quantiles(
        residuals, [*keys, "sensor"], "residual", [THRESHOLD_QUANTILE]
    )
    return quantiles.selectExpr(*keys, "sensor", "size", "quantile AS threshold")


def calibrate_and_evaluate(
    predictions: DataFrame, keys: Sequence[str] = (), /, **baselines: str
) -> DataFrame:
    """Calibrate thresholds on the training set and evaluate on the test set, per key and ``sensor``.

    ``predictions`` must have an ``is_test`` column and should be materialized. ``baseline_mae`` is
    the test MAE of always predicting the training mean. Each entry in ``baselines`` adds the test
    MAE of another baseline, given as an expression with ``{s}`` as the sensor placeholder.
    """
    group_cols = [*keys, "sensor"]
    residuals = unpivot_sensors(
        predictions,
        [*keys, "is_test"],
        reading="{s}",
        residual="{s}_residual",
        **baselines,
    )
    train = predictions.filter("NOT is_test")
    wide_means = summarize(
        train, keys, **{sensor: f"avg({sensor})" for sensor in SENSORS}
    )
    train_means = unpivot_sensors(wide_means, keys, train_mean="{s}")
    train_stats = compute_residual_thresholds(train, keys).join(train_means, group_cols)
    baseline_cols = {"baseline_mae": "train_mean", **{name: name for name in baselines}}
    return summarize(
        look_up(residuals, materialize(train_stats), group_cols),
        [*group_cols, "threshold"],
        train_rows="count_if(NOT is_test)",
        test_rows="count_if(is_test)",
        mae="avg(residual) FILTER (WHERE is_test)",
        train_over="count_if(NOT is_test AND residual > threshold)",
        test_over="count_if(is_test AND residual > threshold)",
        **{
            name: f"avg(abs(reading - {col})) FILTER (WHERE is_test)"
            for name, col in baseline_cols.items()
        },
    )


def collect_thresholds(report: DataFrame) -> dict[str, float]:
    """Collect the thresholds of a report with one row per sensor, in ``SENSORS`` order."""
    thresholds = dict(report.select("sensor", "threshold").collect())
    return {sensor: thresholds[sensor] for sensor in SENSORS}


def train_detector(
    readings: DataFrame,
    params: ForestParams = FULL_FOREST,
    include_current: bool = True,
    keys: Sequence[str] = BY_DEVICE,
) -> Detector:
    """Fit and calibrate on the first 80% of the feature rows, and evaluate on the rest."""
    split = ordered_split(build_training_features(readings, include_current, keys))
    forest = fit_forest(split.train, split.train_rows, params)
    keep_cols = ["is_test", *(f"{sensor}_{ROLLING_MEAN}" for sensor in SENSORS)]
    predictions = materialize(forest.predict(split.labelled, keep_cols))
    metrics = calibrate_and_evaluate(predictions, rolling_mae="{s}_" + ROLLING_MEAN)
    report = materialize(
        metrics.selectExpr(
            "sensor",
            *params.columns,
            "train_rows",
            "test_rows",
            "baseline_mae",
            "rolling_mae",
            "mae",
            "threshold",
            "train_over",
        )
    )
    return Detector(
        ModelBundle(forest, collect_thresholds(report), include_current), split, report
    )
