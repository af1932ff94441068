"""Tests that estimates stay within their error bounds and that iterative reports match NumPy."""

import numpy as np
import pytest

from roadpulse.queries import scoring
from roadpulse.queries.scoring_sql import SENSOR_ERRORS
from roadpulse.reports.calibration import clipped_residual_limits
from roadpulse.schemas import SENSORS
from tests.compare import assert_same_rows, connect


@pytest.fixture(scope="module", params=["medium_fleet", "awkward_fleet", "empty_fleet"])
def fleet(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def errors(fleet) -> dict[str, np.ndarray]:
    query = f"SELECT sensor, list(reading - prediction) FROM ({SENSOR_ERRORS}) GROUP BY sensor"
    return {
        sensor: np.array(residuals)
        for sensor, residuals in connect(fleet).sql(query).fetchall()
    }


def assert_near_rank(values, estimate, quantile, rank_error):
    tolerance = abs(estimate) * 1e-9
    assert (
        np.sum(values < estimate - tolerance)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        np.sum(values <= estimate + tolerance)
        >= (quantile - rank_error) * len(values) - 1
    )


def test_approx_residual_thresholds_are_within_rank_error(spark, fleet, errors):
    report = scoring.approx_residual_thresholds(spark, fleet).collect()
    assert {row.sensor: row.readings for row in report} == {
        s: len(e) for s, e in errors.items()
    }
    for row in report:
        assert_near_rank(np.abs(errors[row.sensor]), row.threshold, 0.995, 0.0005)


def test_sigma_clipped_limits_match_numpy(spark, fleet, errors):
    expected = []
    for sensor, residuals in errors.items():
        inliers, iterations = residuals, 0
        while (
            iterations < 20
            and (
                is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std()
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        mean = float(inliers.mean())
        stddev = float(inliers.std())
        limits = (mean - 3 * stddev, mean + 3 * stddev)
        expected.append(
            (sensor, len(residuals), len(inliers), iterations, mean, stddev, *limits)
        )
    assert_same_rows(scoring.clipped_residual_limits(spark, fleet).collect(), expected)


def test_sigma_clipping_stops_at_zero_variance(spark):
    predictions_df = spark.range(0, 1000, 1, 7).selectExpr(
        *(f"IF(id = 0, 500, 0) AS {sensor}" for sensor in SENSORS),
        *(
            f"{value}D AS {sensor}_pred"
            for sensor, value in zip(SENSORS, (0.1, 0.7, 46.6, 1 / 3))
        ),
    )
    limits_df = clipped_residual_limits(predictions_df).select(
        "kept", "rounds", "deviation"
    )
    assert set(map(tuple, limits_df.collect())) == {(999, 1, 0)}
