"""Evaluation and threshold calibration reports for a saved forest model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.sql import double_literal, comma_separated, quote, struct
from roadpulse.models.bundle import ModelBundle
from roadpulse.models.detector import THRESHOLD_QUANTILE, compute_residual_thresholds
from roadpulse.models.forest import Forest
from roadpulse.operators import recent
from roadpulse.operators.alerts import sensor_lookup_expr
from roadpulse.operators.features import ROLLING_MEAN, ROLLING_ROWS, TrainTestSplit
from roadpulse.operators.frames import (
    cached,
    with_sql_columns,
    unpivot_sensors,
    create_small_df,
    summarize,
)
from roadpulse.operators.quantiles import exact_quantiles
from roadpulse.schemas import SENSORS
from roadpulse.sources.workspace import materialize

# Accuracy for percentile_approx. The relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def holdout_error(split: TrainTestSplit, forest: Forest) -> DataFrame:
    """Compute each sensor's test error alongside a baseline that predicts the previous reading."""
    predictions = forest.predict(split.test, [f"{sensor}_lag1" for sensor in SENSORS])
    errors = unpivot_sensors(
        predictions, [], residual="{s}_residual", step="abs(double({s}) - {s}_lag1)"
    )
    return summarize(
        errors,
        ["sensor"],
        test_rows="count(*)",
        mae="avg(residual)",
        max_error="max(residual)",
        previous_mae="avg(step)",
    )


def threshold_sweep(
    split: TrainTestSplit,
    forest: Forest,
    per_mille: Sequence[int] = (900, 950, 990, 995, 999),
) -> DataFrame:
    """Compute thresholds at several training residual quantiles and count the test rows each flags."""
    passthrough_cols = ["device_id", "is_test"]
    predictions = materialize(forest.predict(split.labelled, passthrough_cols))
    errors = unpivot_sensors(predictions, passthrough_cols, residual="{s}_residual")
    levels = [level / 1000 for level in per_mille]
    quantiles = exact_quantiles(
        errors.filter("NOT is_test"), ["sensor"], "residual", levels
    )
    # Small enough to broadcast: one row per sensor and quantile level.
    thresholds = F.broadcast(
        quantiles.selectExpr(
            "sensor", "int(round(level * 1000)) AS per_mille", "quantile AS threshold"
        )
    )
    return summarize(
        errors.filter("is_test").join(thresholds, "sensor"),
        ["sensor", "per_mille", "threshold"],
        test_rows="count(*)",
        test_over="count_if(residual > threshold)",
        devices_over="count(DISTINCT IF(residual > threshold, device_id, NULL))",
    )


def device_thresholds(
    readings: DataFrame, bundle: ModelBundle, min_readings: int = 200
) -> DataFrame:
    """Compute per-device thresholds, falling back to the fleet's below ``min_readings``.

    The ``own`` column is true when the threshold is device-specific.
    """
    predictions = materialize(
        bundle.forest.predict(bundle.features(readings), ["device_id"])
    )
    has_enough_history = f"size >= {min_readings}"
    return compute_residual_thresholds(predictions, ["device_id"]).selectExpr(
        "device_id",
        "sensor",
        "size AS readings",
        f"{has_enough_history} AS own",
        f"IF({has_enough_history}, threshold, {sensor_lookup_expr(bundle.thresholds)}) AS threshold",
    )


def approx_residual_thresholds(predictions: DataFrame) -> DataFrame:
    """Estimate thresholds in a single pass, without materializing intermediate results."""
    quantile_exprs = {
        sensor: f"percentile_approx({sensor}_residual, {THRESHOLD_QUANTILE}, {_QUANTILE_ACCURACY})"
        for sensor in SENSORS
    }
    fleet_stats = summarize(
        predictions, [], readings="count(*)", **quantile_exprs
    ).filter("readings > 0")
    return unpivot_sensors(fleet_stats, [], readings="readings", threshold="{s}")


def daily_residual_drift(readings: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Compute daily MAE, bias and flagged rate per sensor, to show when to retrain."""
    scored = with_sql_columns(
        bundle.score(bundle.features(readings)), reading_date="date(date_time)"
    )
    errors = unpivot_sensors(
        scored, ["reading_date"], error="{s} - {s}_pred", flagged="{s}_flagged"
    )
    daily_stats = summarize(
        errors,
        ["reading_date", "sensor"],
        readings="count(*)",
        mae="avg(abs(error))",
        bias="avg(error)",
        flagged="count_if(flagged)",
    )
    window_7d = (
        "OVER (PARTITION BY sensor ORDER BY unix_date(reading_date) RANGE 6 PRECEDING)"
    )
    return with_sql_columns(
        daily_stats,
        flagged_share="flagged / readings",
        flagged_share_7d=f"sum(flagged) {window_7d} / sum(readings) {window_7d}",
    )


def clipped_residual_limits(
    predictions: DataFrame, num_stddevs: float = 3, max_iterations: int = 20
) -> DataFrame:
    """Estimate each sensor's normal error range by iterative sigma clipping.

    Each iteration permanently excludes errors more than ``num_stddevs`` standard deviations from
    the mean of the remaining errors. It runs one aggregation over the cached errors of all four
    sensors.
    """
    errors = materialize(
        predictions.selectExpr(*(f"{s} - {s}_pred AS {s}" for s in SENSORS))
    )
    bounds = dict.fromkeys(SENSORS, (-float("inf"), float("inf")))
    iterations = dict.fromkeys(SENSORS, 0)
    with cached(errors):
        initial_stats = stats = _compute_clipped_stats(errors, bounds)
        for _ in range(max_iterations):
            for sensor, (inlier_count, mean, stddev) in stats.items():
                if inlier_count and stddev:
                    low, high = bounds[sensor]
                    margin = num_stddevs * stddev
                    bounds[sensor] = (max(low, mean - margin), min(high, mean + margin))
            previous_stats, stats = stats, _compute_clipped_stats(errors, bounds)
            clipped_sensors = [
                s for s in SENSORS if stats[s].kept < previous_stats[s].kept
            ]
            if not clipped_sensors:
                break
            for sensor in clipped_sensors:
                iterations[sensor] += 1

    summary_rows = [
        (
            sensor,
            initial_stats[sensor].kept,
            inlier_count,
            iterations[sensor],
            mean,
            stddev,
        )
        for sensor, (inlier_count, mean, stddev) in stats.items()
        if inlier_count
    ]
    schema = (
        "sensor string, readings bigint, kept bigint, rounds int, mean_error double, "
        "deviation double"
    )
    return with_sql_columns(
        create_small_df(predictions.sparkSession, summary_rows, schema),
        low_limit=f"mean_error - {num_stddevs} * deviation",
        high_limit=f"mean_error + {num_stddevs} * deviation",
    )


def planted_spike_recall(
    readings: DataFrame, bundle: ModelBundle, factors: Sequence[int] = (1, 2, 4)
) -> DataFrame:
    """Measure recall on synthetic spikes injected into non-anomalous latest readings.

    Each spike is ``factor`` times the sensor's threshold. A rolling mean that includes the
    current reading leaks the spike into its prediction; ``mean_shift`` is the average resulting
    change in the prediction.
    """
    series_rows = recent.prepare_series_rows(readings)
    latest = recent.get_latest_readings(series_rows, lambda: series_rows)
    history_expr = f"slice(history, 1, {ROLLING_ROWS - 1})"
    weights = {
        f"{s}_weight": f"{int(bundle.include_current)} / (1 + size(array_compact({history_expr}.{s})))"
        for s in SENSORS
    }
    passthrough_cols = ["device_id", *weights]
    features = recent.features_from_history(
        with_sql_columns(latest, **weights), passthrough_cols, bundle.include_current
    )
    normal_readings = bundle.score(
        features, [*passthrough_cols, *bundle.forest.features]
    ).filter("NOT is_anomalous")

    spike_structs = comma_separated(
        struct(
            [f"{quote(s)} AS sensor", f"{factor} AS factor", f"{s}_pred AS unspiked"]
        )
        for s in SENSORS
        for factor in factors
    )
    spiked_exprs = {}
    for s, threshold in bundle.thresholds.items():
        spike = f"IF(sensor = '{s}', factor * {double_literal(threshold)}, 0)"
        spiked_exprs[s] = f"{s} + {spike}"
        spiked_exprs[f"{s}_{ROLLING_MEAN}"] = (
            f"{s}_{ROLLING_MEAN} + {spike} * {s}_weight"
        )
    trials = with_sql_columns(
        normal_readings.selectExpr("*", f"inline(array({spike_structs}))"),
        **spiked_exprs,
    )
    scored = bundle.score(trials, ["device_id", "sensor", "factor", "unspiked"])

    def spiked_sensor_expr(suffix: str) -> str:
        return f"CASE sensor {' '.join(f'WHEN {quote(s)} THEN {s}_{suffix}' for s in SENSORS)} END"

    return summarize(
        scored,
        ["sensor", "factor"],
        trials="count(*)",
        detected=f"count_if({spiked_sensor_expr('flagged')})",
        recall=f"avg(int({spiked_sensor_expr('flagged')}))",
        mean_shift=f"avg({spiked_sensor_expr('pred')} - unspiked)",
    )


def _compute_clipped_stats(
    errors: DataFrame, bounds: dict[str, tuple[float, float]]
) -> dict:
    """Return the count, mean and standard deviation of each sensor's errors within its bounds."""
    inlier_exprs = {
        sensor: f"IF({sensor} BETWEEN {double_literal(low)} AND {double_literal(high)}, {sensor}, NULL)"
        for sensor, (low, high) in bounds.items()
    }
    # Force a zero stddev for identical values. Floating-point error could otherwise produce a
    # tiny nonzero one, and bounds that exclude every value.
    stat_exprs = {
        s: f"struct(count({s}) AS kept, avg({s}), IF(min({s}) < max({s}), stddev_pop({s}), 0))"
        for s in bounds
    }
    return (
        summarize(with_sql_columns(errors, **inlier_exprs), [], **stat_exprs)
        .first()
        .asDict()
    )
