"""Tests for features, the ordered train/test split, and fast paths over a device's latest rows."""

import random
from collections import defaultdict
from datetime import datetime

import pytest

from roadpulse import schemas
from roadpulse.operators import features, recent
from roadpulse.operators.frames import get_last_n_per_key
from roadpulse.operators.series import MIN_SLICE_ROWS
from roadpulse.sources.fleet import read_table
from tests.compare import assert_same_rows
from tests.rows import make_df, at_minute, reading, values

RPM_FEATURE_COLUMNS = ("id", "rpm_lag1", "rpm_lag2", "rpm_rolling_mean_5")


def make_rpm_series_df(spark, *rpms):
    return make_df(
        spark,
        [reading(n, rpm=rpm) for n, rpm in enumerate(rpms, 1)],
        schemas.READINGS_SCHEMA,
    )


def test_lags_and_rolling_means(spark):
    df = make_rpm_series_df(spark, 1000, 1100, 1200, 1600, 2000, 2500, 9000)
    assert values(features.build_scoring_features(df), *RPM_FEATURE_COLUMNS)[:4] == [
        (3, 1100, 1000, 1100),
        (4, 1200, 1100, 1225),
        (5, 1600, 1200, 1380),
        (6, 2000, 1600, 1680),
    ]
    no_leakage_df = features.build_scoring_features(df, include_current=False)
    assert values(no_leakage_df, "rpm_rolling_mean_5") == [1050, 1100, 1225, 1380, 1680]


def test_scoring_keeps_nulls_in_history_and_training_skips_them(spark):
    df = make_rpm_series_df(spark, 1000, 1100, None, 1600, 2000, 2500)
    assert values(features.build_scoring_features(df), *RPM_FEATURE_COLUMNS) == [
        (6, 2000, 1600, 1800)
    ]
    assert values(features.build_training_features(df), *RPM_FEATURE_COLUMNS[:3]) == [
        (4, 1100, 1000),
        (5, 1600, 1100),
        (6, 2000, 1600),
    ]


def test_latest_features_skip_newer_incomplete_rows(spark):
    df = make_rpm_series_df(spark, 1000, 1100, 1200, None, 2000)
    assert values(recent.get_latest_features(df), "id") == [3]


def test_dayofweek_is_0_for_monday_and_6_for_sunday(spark):
    times = [datetime(2023, 1, 1)] * 2 + [
        datetime(2024, 1, 1, 23, 59),
        datetime(2024, 1, 7),
    ]
    df = make_df(
        spark,
        [reading(n, date_time=t) for n, t in enumerate(times)],
        schemas.READINGS_SCHEMA,
    )
    assert values(features.build_scoring_features(df), "dayofweek", "hour") == [
        (0, 23),
        (6, 0),
    ]


@pytest.mark.parametrize(("total", "train"), [(10, 8), (11, 8), (2, 1), (1, 0)])
def test_ordered_split_holds_out_last_20_percent_rounded_up(spark, total, train):
    split = features.ordered_split(make_rpm_series_df(spark, *[0] * total))
    assert values(split.train, "id") == list(range(1, train + 1))
    assert split.test.count() == total - train


@pytest.mark.parametrize("include_current", [True, False])
def test_tail_and_history_features_match_window_features(
    slicing_spark, awkward_fleet, include_current
):
    readings_df = read_table(slicing_spark, awkward_fleet, "vehicle_telemetry")
    all_features_df = features.build_scoring_features(readings_df, include_current)
    expected_df = get_last_n_per_key(
        all_features_df, ["device_id"], features.TIME_ORDER, 1
    )

    def collect_features(latest_df):
        features_df = recent.features_from_history(
            latest_df, ["device_id"], include_current
        )
        return features_df.select(*expected_df.columns).collect()

    series_df = recent.prepare_series_rows(readings_df)
    assert_same_rows(
        collect_features(recent.find_latest_in_history(series_df, ["device_id"])),
        expected_df.collect(),
    )
    tail_latest_df = recent.find_latest_in_tail(
        recent.collect_tails(series_df, ["device_id"])
    )
    assert values(tail_latest_df.filter("NOT decided"), "device_id") == ["lost"]
    expected_decided_df = expected_df.filter("device_id <> 'lost'")
    assert_same_rows(
        collect_features(tail_latest_df.filter("decided")),
        expected_decided_df.collect(),
    )


@pytest.mark.parametrize(
    ("slice_rows", "batch_rows"), [(20_000, 7), (3, 10_000), (40, 2)]
)
def test_history_at_arrival_matches_row_by_row_replay(spark, slice_rows, batch_rows):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set(MIN_SLICE_ROWS, str(slice_rows))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    devices = rng.choices(["van", "Van", "", "bus"], [20, 4, 2, 1], k=400)
    clock_skews = [0, 0, 0, 2, -3, -40]
    rows = [
        reading(
            n, device_id=device, date_time=at_minute(n // 2 + rng.choice(clock_skews))
        )
        for n, device in enumerate(devices)
    ]
    rows[200] |= {"device_id": "van", "date_time": at_minute(160)}
    rows = sorted(rows + rows[::9], key=lambda row: row["id"])
    history_by_device = defaultdict(list)
    expected = []
    for row in rows:
        history, sort_key = history_by_device[row["device_id"]], (
            row["date_time"],
            row["id"],
        )
        if all(sort_key > prev_key for prev_key in history):
            expected.append(
                (row["id"], [id for _, id in sorted(history, reverse=True)[:5]])
            )
        history.append(sort_key)

    rng.shuffle(rows)
    actual_df = recent.get_history_at_arrival(
        make_df(session, rows, schemas.READINGS_SCHEMA), ["id"]
    )
    assert (
        sorted(map(tuple, actual_df.select("reading.id", "history.id").collect()))
        == expected
    )


def test_history_at_arrival_plan_has_single_sort(spark, capsys):
    recent.get_history_at_arrival(make_rpm_series_df(spark, 1, 2, 3), ["id"]).explain()
    assert capsys.readouterr().out.count("Sort [") == 1
