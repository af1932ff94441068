"""Test splitting readings with a shared device ID into per-vehicle tracks."""

from random import Random

import pytest

from roadpulse import schemas
from roadpulse.operators import tracks
from roadpulse.operators.features import build_scoring_features, build_training_features
from roadpulse.operators.frames import with_sql_columns
from roadpulse.operators.tracks import assign_tracks
from roadpulse.queries import cleaning_sql, scoring_sql
from roadpulse.queries.scoring import recheck_shared_alerts
from roadpulse.sources.fleet import read_table
from tests.compare import assert_same_rows, connect
from tests.rows import make_df, at_minute, reading, values


def test_passing_vehicles_get_separate_tracks(slicing_spark):
    def make_trip_readings(first_id, speed, longitude, direction):
        degrees_per_minute = direction * speed / 60 / 111.195
        return [
            reading(
                first_id + n,
                device_id="shared",
                date_time=at_minute(n),
                speed=speed,
                latitude=0.001 * direction,
                longitude=(longitude + n * degrees_per_minute + 180) % 360 - 180,
            )
            for n in range(30)
            if n not in (7, 20, 21, 22)
        ]

    eastbound = make_trip_readings(100, 60, 179.9, 1)
    westbound = make_trip_readings(200, 30, -179.9, -1)
    duplicates = [eastbound[3] | {"id": 1000 + n} for n in range(50)]
    incomplete = [
        eastbound[4] | {"id": 300, "latitude": None},
        eastbound[5] | {"id": 301, "date_time": None},
    ]
    unshared = [reading(1), reading(2, latitude=10.0), reading(3, device_id=None)]
    readings_df = make_df(
        slicing_spark,
        eastbound + westbound + duplicates + incomplete + unshared,
        schemas.READINGS_SCHEMA,
    )
    assert dict(values(assign_tracks(readings_df), "id", "track")) == {
        **{row["id"]: 100 for row in eastbound + duplicates},
        **{row["id"]: 200 for row in westbound},
        **{1: 0, 2: 0, 3: 0, 300: None, 301: None},
    }


def test_recovers_known_vehicles_after_merging_device_ids(spark, medium_fleet):
    telemetry_df = read_table(spark, medium_fleet, "vehicle_telemetry")
    known_df = telemetry_df.where("device_id <> 'obd-00000000'")
    merged_df = with_sql_columns(known_df, vehicle="device_id", device_id="'merged'")
    tracks_pdf = (
        assign_tracks(merged_df)
        .where("track IS NOT NULL")
        .orderBy("date_time", "id")
        .toPandas()
    )

    prev_vehicle = tracks_pdf.groupby("track").vehicle.shift()
    assert (prev_vehicle == tracks_pdf.vehicle)[prev_vehicle.notna()].mean() > 0.995
    prev_reading = tracks_pdf.groupby("vehicle")[["track", "date_time"]].shift()
    is_same_trip = (
        tracks_pdf.date_time - prev_reading.date_time
    ).dt.total_seconds() <= 130
    assert (prev_reading.track == tracks_pdf.track)[is_same_trip].mean() > 0.98


def test_device_is_flagged_as_shared_after_three_impossible_jumps(spark):
    # Each device alternates between two locations: (jump count, interval in seconds, distance in km).
    jump_cases = {
        "thrice": (3, 10, 1.1),
        "twice": (2, 10, 50),
        "near": (9, 1, 0.9),
        "hasty": (4, 54, 3.8),
        "drivable": (9, 54, 3.7),
        "unhurried": (9, 55, 50),
    }
    positions = [
        {
            "device_id": device_id,
            "date_time": at_minute(n * seconds / 60),
            "latitude": n % 2 * km / 111.195,
        }
        for device_id, (num_jumps, seconds, km) in jump_cases.items()
        for n in range(num_jumps + 1)
    ]
    readings_df = make_df(
        spark,
        [reading(n, **position) for n, position in enumerate(positions)],
        schemas.READINGS_SCHEMA,
    )
    assert dict(tracks.find_shared_devices(readings_df).collect()) == {
        "thrice": 3,
        "hasty": 4,
    }


def generate_parked_readings(num_vehicles, num_minutes):
    """Generate readings for vehicles idling in a 3 km square, with one device ID and distinct RPMs."""
    rng = Random(1)
    return [
        reading(
            vehicle * num_minutes + n,
            date_time=at_minute(n + time_offset),
            rpm=vehicle,
            speed=0,
            latitude=1 + lat_offset * 0.027,
            longitude=1 + lon_offset * 0.027,
        )
        for vehicle in range(num_vehicles)
        for time_offset, lat_offset, lon_offset in [
            (rng.random(), rng.random(), rng.random())
        ]
        for n in range(num_minutes)
    ]


def test_lag_features_by_track_do_not_mix_vehicles(spark):
    readings_df = make_df(
        spark, generate_parked_readings(5, 6), schemas.READINGS_SCHEMA
    )
    is_mixed = "rpm_lag1 <> rpm OR rpm_lag2 <> rpm OR rpm_rolling_mean_5 <> rpm"
    assert build_scoring_features(readings_df).where(is_mixed).count() == 28
    tracked_df, keys = tracks.resolve_series_keys(readings_df, by_track=True)
    for features_df in (
        build_scoring_features(tracked_df, keys=keys),
        build_training_features(tracked_df, keys=keys),
    ):
        assert features_df.count() == 5 * 4 and features_df.where(is_mixed).isEmpty()


def test_comparisons_scale_linearly_with_vehicle_density(spark, monkeypatch):
    original_summarize = tracks.summarize
    comparison_counts = []

    def summarize_spy(df, keys, **aggregations):
        if "best" in aggregations:
            comparison_counts[-1] += df.count()
        return original_summarize(df, keys, **aggregations)

    monkeypatch.setattr(tracks, "summarize", summarize_spy)
    for num_vehicles in (50, 200):
        comparison_counts.append(0)
        assign_tracks(
            make_df(
                spark,
                generate_parked_readings(num_vehicles, 10),
                schemas.READINGS_SCHEMA,
            )
        )
    assert comparison_counts[1] / comparison_counts[0] == pytest.approx(4, rel=0.25)


def test_shared_device_alerts_are_rescored_per_track(spark, medium_fleet, empty_fleet):
    actual = recheck_shared_alerts(spark, medium_fleet).toArrow()
    connection = connect(medium_fleet)
    connection.register("found", actual)
    shared_sql = (
        f"SELECT * FROM ({cleaning_sql.READINGS}) SEMI JOIN found USING (device_id)"
    )
    tracked_sql = f"SELECT r.*, track FROM ({shared_sql}) r JOIN found USING (id) WHERE track IS NOT NULL"
    device_scores_sql = scoring_sql.scored(scoring_sql.features(shared_sql))
    track_scores_sql = scoring_sql.scored(
        scoring_sql.features(tracked_sql, "device_id, track")
    )
    expected = connection.sql(
        f"""SELECT id, found.device_id, track, m.anomaly_score, t.anomaly_score, CASE
            WHEN t.is_anomalous IS NULL THEN 'unscored'
            WHEN t.is_anomalous AND m.anomaly_score > 0 THEN 'confirmed'
            WHEN t.is_anomalous THEN 'new' WHEN m.anomaly_score > 0 THEN 'withdrawn'
            ELSE 'normal' END
        FROM ({shared_sql}) LEFT JOIN found USING (id) LEFT JOIN ({device_scores_sql}) m ON m.telemetry_id = id
        LEFT JOIN ({track_scores_sql}) t ON t.telemetry_id = id"""
    )
    assert_same_rows((row.values() for row in actual.to_pylist()), expected.fetchall())
    assert {"withdrawn", "normal", "unscored"} <= set(actual["outcome"].to_pylist())
    assert recheck_shared_alerts(spark, empty_fleet).isEmpty()
