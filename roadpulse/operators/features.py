"""The 16 features used to predict a reading's sensor values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.clock import from_micros, to_micros
from roadpulse.functions.sql import all_not_null, struct
from roadpulse.operators.frames import with_sql_columns, replace_nan_with_null
from roadpulse.operators.numbering import with_row_numbers
from roadpulse.operators.series import Series
from roadpulse.schemas import POSITION, READING_FIELDS, SENSORS
from roadpulse.sources.workspace import materialize

LAGS = (1, 2)
ROLLING_ROWS = 5
ROLLING_MEAN = f"rolling_mean_{ROLLING_ROWS}"

# Hours run from 0 to 23, and days from Monday 0 to Sunday 6.
CALENDAR_FEATURES = {"hour": "hour(date_time)", "dayofweek": "weekday(date_time)"}

_HISTORY_FEATURES = (*(f"lag{lag}" for lag in LAGS), ROLLING_MEAN)
FEATURES = (
    *(f"{sensor}_{feature}" for sensor in SENSORS for feature in _HISTORY_FEATURES),
    *CALENDAR_FEATURES,
    *POSITION,
)

READING_KEY = ("id", "device_id", "date_time")
TIME_ORDER = ("date_time", "id")

# Series partition keys: the device id, or the device id and track when an id is shared.
BY_DEVICE = ("device_id",)
BY_TRACK = ("device_id", "track")

# A row without a device has no history. A row without a timestamp sorts last and is never
# complete, so it never appears in the history of a usable row.
HAS_DEVICE_AND_TIME = all_not_null(["device_id", "date_time"])

# The test set size is the row count divided by this value, rounded up.
TEST_SPLIT_DIVISOR = 5


def build_device_series(readings: DataFrame) -> Series:
    """Build a series partitioned by device and ordered by time, then id."""
    return Series.of(readings, ["device_id"], TIME_ORDER)


def lag_feature_exprs(window: str) -> dict[str, str]:
    """Return expressions for each sensor's one- and two-row lags, regardless of time gaps."""
    return {
        f"{s}_lag{lag}": f"lag({s}, {lag}) OVER ({window})"
        for s in SENSORS
        for lag in LAGS
    }


def rolling_mean_exprs(window: str, include_current: bool) -> dict[str, str]:
    """Return expressions for each sensor's five-row mean, ending at the current or previous row."""
    offset = 0 if include_current else 1
    frame = f"ROWS BETWEEN {ROLLING_ROWS - 1 + offset} PRECEDING AND {offset} PRECEDING"
    return {f"{s}_{ROLLING_MEAN}": f"avg({s}) OVER ({window} {frame})" for s in SENSORS}


def build_scoring_features(
    readings: DataFrame,
    include_current: bool = True,
    series: Series | None = None,
    keys: Sequence[str] = BY_DEVICE,
) -> DataFrame:
    """Return sensors and features for complete readings, using unfiltered history per ``keys``.

    Incomplete rows are dropped after windowing, so they still count towards lags and window frames.
    Rows with a null key are excluded. With ``include_current``, the target value is included in
    its own rolling mean.
    """
    extra_keys = [key for key in keys if key not in READING_KEY]
    keyed_df = readings.filter(all_not_null([*keys, "date_time"])).select(
        "id", *READING_FIELDS, *extra_keys
    )
    windowed_df = (series or Series.of(readings, keys, TIME_ORDER)).look_back(
        replace_nan_with_null(keyed_df),
        ROLLING_ROWS,
        lambda window: lag_feature_exprs(window)
        | rolling_mean_exprs(window, include_current),
    )
    lag_cols = (f"{sensor}_lag{lag}" for sensor in SENSORS for lag in LAGS)
    complete_df = with_sql_columns(
        windowed_df.filter(all_not_null([*SENSORS, *lag_cols, *POSITION])),
        **CALENDAR_FEATURES,
    )
    return complete_df.selectExpr(*READING_KEY, *extra_keys, *SENSORS, *FEATURES)


def filter_training_rows(readings: DataFrame) -> DataFrame:
    """Return the readings that are flagged valid and have all four sensor values."""
    return readings.filter(f"is_valid AND {all_not_null(SENSORS)}")


def build_training_features(
    readings: DataFrame, include_current: bool = True, keys: Sequence[str] = BY_DEVICE
) -> DataFrame:
    """Compute features over the training rows only, so that lags skip filtered-out rows."""
    return build_scoring_features(
        filter_training_rows(readings), include_current, keys=keys
    )


@dataclass(frozen=True)
class TrainTestSplit:
    """A split holding out the last fifth of ``total`` rows. ``places`` maps keys to ``row_no``."""

    rows: DataFrame
    places: DataFrame
    total: int

    @property
    def train_rows(self) -> int:
        return self.total * (TEST_SPLIT_DIVISOR - 1) // TEST_SPLIT_DIVISOR

    @cached_property
    def labelled(self) -> DataFrame:
        """All rows, with ``is_test`` set by comparing each sort key to the first test row's."""
        sort_exprs = ("device_id", to_micros("date_time"), "id")
        first_test_row = (
            self.places.filter(f"row_no = {self.train_rows + 1}")
            .selectExpr(*sort_exprs)
            .collect()
        )
        if not first_test_row:
            return with_sql_columns(self.rows, is_test="true")
        ((device_id, micros, reading_id),) = first_test_row
        timestamp = F.expr(from_micros(f"{micros}L"))
        boundary = F.struct(F.lit(device_id), timestamp, F.expr(f"{reading_id}L"))
        sort_key = F.struct("device_id", *TIME_ORDER)
        return self.rows.withColumn("is_test", sort_key >= boundary)

    @property
    def train(self) -> DataFrame:
        return self.labelled.filter("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.labelled.filter("is_test")

    def for_validation(self) -> TrainTestSplit:
        """Split the training rows again in the same way to get a validation set."""
        return TrainTestSplit(self.train, self.places, self.train_rows)


def ordered_split(features_df: DataFrame) -> TrainTestSplit:
    """Split the table in device and time order, not randomly, so the last devices are held out.

    The rows are materialized without a shuffle; only their keys are sorted.
    """
    df = materialize(features_df)
    return TrainTestSplit(
        df, *with_row_numbers(df.select(*READING_KEY), ["device_id", *TIME_ORDER])
    )
