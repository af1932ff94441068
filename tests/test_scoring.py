"""Tests for alert rules, model bundles and scoring job idempotency."""

import math
import shutil
from dataclasses import replace
from random import Random

import pytest

from roadpulse import schemas
from roadpulse.models.bundle import IncompleteBundleError, load_bundle, save_bundle
from roadpulse.models.forest import with_residuals
from roadpulse.operators.alerts import flag_anomalies
from roadpulse.operators.features import FEATURES
from roadpulse.operators.frames import with_sql_columns, replace_nan_with_null
from roadpulse.plans import chains, scoring, training
from roadpulse.queries.scoring_sql import REPLAY_DAILY_SCORING
from roadpulse.reports import anomalies
from roadpulse.schemas import SENSORS
from roadpulse.sources.database import Database
from roadpulse.sources.fleet import read_table, table_path
from roadpulse.sources.folders import Folder
from roadpulse.sources.tables import Table
from tests import odd_fleet
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import make_df, at_minute, reading, stopping_at, values


def score_reading(spark, observed, predicted, thresholds):
    row = dict(zip(SENSORS, observed)) | {
        f"{s}_pred": value for s, value in zip(SENSORS, predicted)
    }
    schema = ", ".join(["device_id string", *(f"{name} double" for name in row)])
    residuals_df = with_residuals(make_df(spark, [row | {"device_id": "van"}], schema))
    return flag_anomalies(residuals_df, dict(zip(SENSORS, thresholds))).first()


def test_only_residuals_strictly_above_threshold_are_flagged(spark):
    result = score_reading(
        spark, (3000, 60, 90, 40), (2750, 55, 87, 39), (100, 5, 2, 4)
    )
    assert result.anomaly_score == 2.5
    assert result.alert_message == (
        "rpm anormal: valor real=3000.00, valor esperado=2750.00, desvio=250.00"
        " | coolant_temp anormal: valor real=90.00, valor esperado=87.00, desvio=3.00"
    )
    assert result.status == f"ALERTA GERADO PARA van: {result.alert_message}"


def test_zero_threshold_flags_only_nonzero_residuals_with_infinite_score(spark):
    healthy = score_reading(spark, (1, 1, 1, 1), (1, 1, 1, 1), (0, 0, 0, 0))
    assert healthy.is_anomalous is False
    assert healthy.anomaly_score is None and healthy.alert_message is None
    assert healthy.status == "Nenhuma anomalia detectada para van."
    assert (
        score_reading(spark, (1, 2, 1, 1), (1, 1, 1, 1), (0, 0, 0, 0)).anomaly_score
        == math.inf
    )


def test_alert_message_rounds_from_exact_binary_value(spark):
    message = score_reading(
        spark, (9, 9, 9, 9), (0.125, 2.675, 1234.5, 0.375), (0, 0, 0, 0)
    ).alert_message
    formatted = [
        clause.split("esperado=")[1].split(",")[0] for clause in message.split(" | ")
    ]
    assert formatted == ["0.12", "2.67", "1234.50", "0.38"]


def test_bundle_round_trip_preserves_ordering_and_rolling_mean_setting(
    spark, tmp_path, awkward_fleet
):
    original = load_bundle(spark, awkward_fleet)
    modified = replace(
        original,
        forest=replace(original.forest, features=FEATURES[::-1]),
        thresholds=dict(reversed(original.thresholds.items())),
        include_current=False,
    )
    for bundle in (original, modified):
        save_bundle(bundle, str(tmp_path))
    loaded = load_bundle(spark, str(tmp_path))
    assert tuple(loaded.forest.features) == FEATURES[::-1]
    assert list(loaded.thresholds.items()) == list(modified.thresholds.items())
    assert not loaded.include_current

    features_df = loaded.features(read_table(spark, awkward_fleet, "vehicle_telemetry"))
    assert_same_rows(
        *(bundle.forest.predict(features_df).collect() for bundle in (loaded, original))
    )


def test_interrupted_save_preserves_previous_bundle(spark, tmp_path, awkward_fleet):
    original = load_bundle(spark, awkward_fleet)
    save_bundle(original, str(tmp_path))
    with stopping_at(Folder, "write_text"):
        save_bundle(
            replace(original, thresholds=dict.fromkeys(SENSORS, 1.0)), str(tmp_path)
        )
    assert load_bundle(spark, str(tmp_path)).thresholds == original.thresholds


@pytest.mark.parametrize(
    "lost", ["bundle.json", "model_trees.parquet", "model_thr*", "part-*"]
)
def test_incomplete_bundle_is_rejected(spark, tmp_path, awkward_fleet, lost):
    save_bundle(load_bundle(spark, awkward_fleet), str(tmp_path / "whole"))
    shutil.copytree(
        tmp_path / "whole", tmp_path / "partial", ignore=shutil.ignore_patterns(lost)
    )
    with pytest.raises(IncompleteBundleError):
        load_bundle(spark, str(tmp_path / "partial"))


def test_reruns_and_backfills_do_not_duplicate_alerts(spark, tmp_path, awkward_fleet):
    readings_path = table_path(awkward_fleet, "vehicle_telemetry")
    alerts = Table(spark, str(tmp_path / "alerts"), schemas.ALERTS_SCHEMA)
    for _ in range(2):
        scored_df = scoring.score_latest(
            spark, readings_path, awkward_fleet, alerts.path
        )
    assert (
        values(alerts.read(), "telemetry_id")
        == values(scored_df.filter("is_anomalous"), "id")
        != []
    )
    assert len(spark.read.parquet(alerts.path).columns) == 5

    for _ in range(2):
        scoring.backfill_alerts(spark, readings_path, awkward_fleet, alerts.path)
    ids = values(alerts.read(), "telemetry_id")
    assert len(ids) == len(set(ids)) > scored_df.count()


def test_scoring_reads_from_and_writes_to_database(
    spark, tmp_path, small_fleet, monkeypatch
):
    path = table_path(small_fleet, "vehicle_telemetry")
    scoring.backfill_alerts(spark, path, small_fleet, str(tmp_path))
    expected = Table(spark, str(tmp_path), schemas.ALERTS_SCHEMA).read().collect()

    readings_df = replace_nan_with_null(spark.read.parquet(path)).withColumnRenamed(
        "device_id", "vehicle_id"
    )
    with Database.embedded(spark) as database:
        monkeypatch.setenv("DB_URL", database.url)
        database.create(
            "readings", schemas.READINGS_SCHEMA.replace("device_id", "vehicle_id")
        )
        database.append(readings_df, "readings")
        for job in (
            scoring.score_latest,
            scoring.backfill_alerts,
            scoring.backfill_alerts,
        ):
            job(spark, "db:readings", small_fleet, "db:alerts")
        assert_same_rows(
            database.read("alerts", split_on="telemetry_id").collect(), expected
        )
    assert expected


def test_messages_to_alerts_writes_no_duplicates_after_interruption(
    spark, tmp_path, awkward_fleet
):
    messages_path = table_path(awkward_fleet, "uplink_messages")

    def run_pipeline(output_dir):
        chains.messages_to_alerts(
            spark, messages_path, awkward_fleet, f"{tmp_path}/{output_dir}"
        )
        names = ("readings", "quarantine", "clean", "audit", "alerts")
        tables = (
            Table(spark, f"{tmp_path}/{output_dir}/{name}", "device_id string")
            for name in names
        )
        return [table.read().count() for table in tables]

    with stopping_at(chains, "score_latest"):
        run_pipeline("stopped")
    assert run_pipeline("stopped") == run_pipeline("straight")


def test_recalibration_updates_thresholds_and_preserves_forest(
    spark, tmp_path, awkward_fleet
):
    readings_path = table_path(awkward_fleet, "vehicle_telemetry")
    report_df = training.recalibrate(spark, readings_path, awkward_fleet, str(tmp_path))
    old = load_bundle(spark, awkward_fleet)
    new = load_bundle(spark, str(tmp_path))
    assert (
        new.thresholds
        == dict(values(report_df, "sensor", "threshold"))
        != old.thresholds
    )
    assert_same_rows(new.forest.trees.collect(), old.forest.trees.collect())


@pytest.mark.parametrize("works_every", [2, 10**6], ids=["flickering", "dead"])
def test_replay_bounds_candidate_rows_per_run_for_faulty_sensor(spark, works_every):
    rows = [
        reading(
            n,
            received_at=at_minute(72 * n),
            rpm=2000 if n < 9 or n % works_every == 0 else None,
        )
        for n in range(2800)
    ]
    df = with_sql_columns(
        make_df(spark, rows, schemas.READINGS_SCHEMA), run_date="date(received_at)"
    )
    run_dates_df = df.select("device_id", "run_date").distinct()
    assert anomalies.get_candidate_rows(df, run_dates_df).count() == 6 * 140


def test_replay_matches_reference_sql_when_tail_rows_are_insufficient(spark, tmp_path):
    rng = Random(3)
    rows = [
        reading(
            n,
            device_id=f"van-{n % 8}",
            received_at=at_minute(40 * n + 1440 * rng.choice([0, 0, 0, 1, 2, 6])),
            rpm=rng.choice([None, rng.randrange(9000), rng.randrange(3000)]),
            latitude=rng.choice([None, *[1.5] * 7]),
        )
        for n in range(500)
    ]
    fleet_dir = odd_fleet.write(
        tmp_path, odd_fleet.generate_model_tables() | {"vehicle_telemetry": rows}
    )
    readings_df = read_table(spark, fleet_dir, "vehicle_telemetry")
    result_df = anomalies.replay_daily_scoring(
        readings_df, load_bundle(spark, fleet_dir), tail_rows=1
    )
    assert assert_matches_sql(result_df, REPLAY_DAILY_SCORING, fleet_dir) > 100
