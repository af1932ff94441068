"""Offline experiments for the detector: backtesting, depth tuning and feature importance."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame

from roadpulse.functions.clock import week_start
from roadpulse.functions.sql import comma_separated, quote, struct
from roadpulse.models.detector import calibrate_and_evaluate
from roadpulse.models.fitting import FULL_FOREST, ForestParams, fit_forest
from roadpulse.models.forest import Forest
from roadpulse.operators.alerts import sensor_lookup_expr
from roadpulse.operators.features import (
    FEATURES,
    ordered_split,
    build_training_features,
)
from roadpulse.operators.frames import (
    with_sql_columns,
    unpivot_sensors,
    create_small_df,
    summarize,
)
from roadpulse.schemas import SENSORS
from roadpulse.sources.workspace import materialize

_BACKTEST_SCHEMA = (
    "week_start date, sensor string, num_trees int, max_depth int, train_rows bigint, "
    "test_rows bigint, baseline_mae double, mae double, threshold double, test_over bigint"
)


def backtest_weekly_retraining(
    readings: DataFrame, params: ForestParams = FULL_FOREST, num_weeks: int = 3
) -> DataFrame:
    """For each of the last ``num_weeks`` weeks, train on all earlier data and test on that week."""
    features = materialize(
        with_sql_columns(
            build_training_features(readings), week=week_start("date_time")
        )
    )
    weekly_counts = dict(sorted(features.groupBy("week").count().collect()))
    rows_before = dict(
        zip(weekly_counts, accumulate(weekly_counts.values(), initial=0))
    )
    empty_report = create_small_df(readings.sparkSession, [], _BACKTEST_SCHEMA)

    fold_predictions = []
    for test_week in list(weekly_counts)[1:][-num_weeks:]:
        week_literal = f"DATE '{test_week}'"
        history = features.filter(f"week <= {week_literal}")
        fold = with_sql_columns(
            history, week_start=week_literal, is_test=f"week = {week_literal}"
        )
        forest = fit_forest(fold.filter("NOT is_test"), rows_before[test_week], params)
        fold_predictions.append(forest.predict(fold, ["week_start", "is_test"]))
    if not fold_predictions:
        return empty_report
    metrics = calibrate_and_evaluate(
        materialize(reduce(DataFrame.unionByName, fold_predictions)), ["week_start"]
    )
    return metrics.selectExpr("*", *params.columns).select(*empty_report.columns)


def tune_forest_depth(
    readings: DataFrame,
    params: ForestParams = FULL_FOREST,
    depths: Sequence[int] = (5, 10, 15),
) -> DataFrame:
    """Compute each depth's validation MAE on the last 20% of the training set. Test rows are unused.

    Trees are grown greedily from the root, so a shallow tree is a truncation of the deep one and a
    single fit at the maximum depth covers every candidate.
    """
    split = ordered_split(build_training_features(readings)).for_validation()
    deepest_forest = fit_forest(
        split.train, split.train_rows, replace(params, max_depth=max(depths))
    )
    train_means = (
        summarize(split.train, [], **{s: f"avg({s})" for s in SENSORS}).first().asDict()
    )
    depth_predictions = (
        with_sql_columns(
            replace(deepest_forest, max_depth=depth).predict(split.test, []),
            max_depth=str(depth),
        )
        for depth in depths
    )
    residuals = unpivot_sensors(
        reduce(DataFrame.unionByName, depth_predictions),
        ["max_depth"],
        reading="{s}",
        residual="{s}_residual",
    )
    metrics = summarize(
        residuals,
        ["sensor", "max_depth"],
        num_trees=str(params.num_trees),
        fit_rows=f"{split.train_rows}L",
        validation_rows="count(*)",
        baseline_mae=f"avg(abs(reading - {sensor_lookup_expr(train_means)}))",
        mae="avg(residual)",
    )
    rank_expr = "row_number() OVER (PARTITION BY sensor ORDER BY mae, max_depth)"
    return with_sql_columns(metrics, best=f"{rank_expr} = 1")


def feature_importance(forest: Forest, train: DataFrame) -> DataFrame:
    """Compute each feature's share of the total squared-error reduction in a sensor's trees.

    The result also includes the feature's Pearson correlation with the sensor over ``train``.
    """
    nodes = forest.trees.selectExpr("inline(nodes)").filter("feature IS NOT NULL")
    splits = unpivot_sensors(nodes, ["feature", "gain"], value="{s}").filter(
        "value IS NOT NULL"
    )
    gains = summarize(splits, ["sensor", "feature"], gain="sum(gain)")
    importances = with_sql_columns(
        _compute_correlations(train).join(gains, ["sensor", "feature"], "left"),
        importance="coalesce(try_divide(gain, sum(gain) OVER (PARTITION BY sensor)), 0)",
    )
    rank_expr = "row_number() OVER (PARTITION BY sensor ORDER BY importance DESC, feature) AS place"
    return importances.selectExpr(
        "sensor", "feature", "importance", rank_expr, "correlation"
    )


def _compute_correlations(train: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per sensor and feature.

    The result is null if either column is constant, a case in which ``corr`` would fail.
    """
    feature_structs = comma_separated(
        struct([f"{quote(f)} AS feature", f"double({f}) AS value"]) for f in FEATURES
    )
    feature_values = train.selectExpr(*SENSORS, f"inline(array({feature_structs}))")
    corr_exprs = {
        s: f"IF(min(value) < max(value) AND min({s}) < max({s}),"
        f" try_divide(covar_pop(value, {s}), stddev_pop(value) * stddev_pop({s})), NULL)"
        for s in SENSORS
    }
    by_feature = summarize(feature_values, ["feature"], **corr_exprs)
    return unpivot_sensors(by_feature, ["feature"], correlation="{s}")
