"""Test forest training against holdout data and NumPy reference calculations."""

import random
from dataclasses import replace

import numpy as np
import pytest

from roadpulse import schemas
from roadpulse.models import detector, fitting
from roadpulse.models.bundle import load_bundle, save_bundle
from roadpulse.models.device_models import (
    DeviceModels,
    predict_by_device,
    train_device_models,
)
from roadpulse.models.experiments import feature_importance
from roadpulse.models.fitting import (
    SMALL_FOREST,
    ForestParams,
    EmptyTrainingSetError,
    fit_forest,
)
from roadpulse.operators.features import FEATURES, build_training_features
from roadpulse.plans import chains
from roadpulse.plans.scoring import score_by_device
from roadpulse.plans.training import retrain_and_promote
from roadpulse.queries import training
from roadpulse.queries.cleaning_sql import CLEAN_READINGS
from roadpulse.queries.scoring_sql import HOLDOUT_ERROR, SPLIT_FEATURES
from roadpulse.schemas import SENSORS
from roadpulse.sources.fleet import read_table
from roadpulse.sources.folders import Folder
from roadpulse.sources.workspace import materialize
from tests.compare import assert_same_rows, connect
from tests.rows import BASE_TIME, make_df, reading, stopping_at, append_parquet, values

TINY_FOREST_SIZE = ForestParams(num_trees=3, max_depth=4)


def generate_drive_readings(device_id, count, first_id=0, offset=0):
    """Generate readings that follow slow, noisy sine waves so that lag features are predictive."""
    rng = random.Random(first_id)
    signals = (50 + 40 * np.sin(n / 9 + np.arange(4)) + offset for n in range(count))
    return [
        reading(n, device_id=device_id)
        | {
            sensor: int(value + rng.random() * 4)
            for sensor, value in zip(SENSORS, sensor_values)
        }
        for n, sensor_values in enumerate(signals, first_id)
    ]


def compute_baseline_mae(train_pdf, test_pdf, sensor):
    return pytest.approx((test_pdf[sensor] - train_pdf[sensor].mean()).abs().mean())


@pytest.fixture(scope="module")
def table(medium_fleet):
    return connect(medium_fleet).sql(f"{SPLIT_FEATURES} ORDER BY row_no").df()


@pytest.fixture(scope="module")
def halves(table):
    return table[table.subset == "train"], table[table.subset == "test"]


def test_report_metrics_match_fitted_forest(spark, medium_fleet, halves):
    readings_df = read_table(spark, medium_fleet, "vehicle_telemetry")
    result = detector.train_detector(readings_df, SMALL_FOREST)
    predictions_pdf = (
        result.bundle.forest.predict(result.split.rows).toPandas().set_index("id")
    )
    train_pdf, test_pdf = halves
    assert sorted(values(result.report, "sensor")) == sorted(SENSORS)
    for row in result.report.collect():
        residuals = predictions_pdf[f"{row.sensor}_residual"]
        assert (row.train_rows, row.test_rows) == (len(train_pdf), len(test_pdf))
        assert row.baseline_mae == compute_baseline_mae(train_pdf, test_pdf, row.sensor)
        assert (
            pytest.approx(residuals[test_pdf.id].mean())
            == row.mae
            < 0.75 * row.baseline_mae
        )
        assert row.threshold == pytest.approx(
            np.quantile(residuals[train_pdf.id], 0.995)
        )
        assert row.threshold == result.bundle.thresholds[row.sensor]
        assert (
            (residuals[train_pdf.id] > row.threshold).sum()
            == row.train_over
            <= 0.005 * len(train_pdf) + 1
        )


def test_holdout_rows_do_not_leak_into_forest_or_thresholds(spark):
    def fit_thresholds(offset):
        rows = generate_drive_readings("a", 162) + generate_drive_readings(
            "z", 42, first_id=500, offset=offset
        )
        return detector.train_detector(
            make_df(spark, rows, schemas.READINGS_SCHEMA), TINY_FOREST_SIZE
        ).bundle.thresholds

    assert fit_thresholds(0) == pytest.approx(fit_thresholds(5000))


def test_empty_input_raises_or_returns_no_rows(spark, empty_fleet):
    with pytest.raises(EmptyTrainingSetError):
        training.train_detector(spark, empty_fleet)
    assert training.backtest_weekly_retraining(spark, empty_fleet).isEmpty()
    assert training.score_with_device_models(spark, empty_fleet).isEmpty()


def test_trains_on_single_row(spark):
    readings_df = make_df(spark, map(reading, range(4)), schemas.READINGS_SCHEMA)
    result = detector.train_detector(readings_df, ForestParams(10, 15))
    assert set(values(result.report, "train_rows", "mae", "threshold")) == {(1, 0, 0)}


def test_constant_columns_have_zero_importance_and_null_correlation(spark):
    rows = [reading(n, rpm=n, latitude=0.1) for n in range(500)]
    train_df = materialize(
        build_training_features(
            make_df(spark, rows, schemas.READINGS_SCHEMA)
        ).repartition(7)
    )
    report = feature_importance(fit_forest(train_df, 498, TINY_FOREST_SIZE), train_df)
    constant_df = report.where(
        "sensor = 'speed' OR feature IN ('latitude', 'longitude')"
    )
    assert set(values(constant_df, "importance", "correlation")) == {(0, None)}


def test_training_handles_edge_case_rows(slicing_spark, awkward_fleet):
    telemetry_df = read_table(slicing_spark, awkward_fleet, "vehicle_telemetry")
    non_finite_rows = [
        row | {"latitude": float("inf") * (-1) ** row["id"]}
        for row in generate_drive_readings("0", 30)
    ]
    readings_df = telemetry_df.unionByName(
        make_df(slicing_spark, non_finite_rows, schemas.READINGS_SCHEMA)
    )
    report = detector.train_detector(readings_df, ForestParams(3, 8)).report.toPandas()
    assert np.isfinite(report[["mae", "threshold"]]).all(axis=None)


@pytest.mark.parametrize("task_rows", [10_000, 12])
def test_full_depth_trees_fit_better_than_truncated_trees(spark, task_rows):
    train_df = materialize(
        build_training_features(
            make_df(spark, generate_drive_readings("a", 302), schemas.READINGS_SCHEMA)
        )
    )
    forest = fit_forest(train_df, 300, ForestParams(4, 14), task_rows)

    def compute_error(depth):
        predictions_df = replace(forest, max_depth=depth).predict(train_df)
        return predictions_df.selectExpr(
            "avg(rpm_residual + engine_load_residual)"
        ).first()[0]

    assert forest.votes == [4] * 4
    assert (
        compute_error(None)
        == compute_error(14)
        < 0.75 * compute_error(5)
        < 0.75 * compute_error(2)
    )


def test_duplicates_exceeding_task_row_limit_end_in_a_leaf(spark):
    duplicates = [reading(n, date_time=BASE_TIME) for n in range(1000, 1300)]
    train_df = materialize(
        build_training_features(
            make_df(
                spark,
                generate_drive_readings("a", 102) + duplicates,
                schemas.READINGS_SCHEMA,
            )
        )
    )
    forest = fit_forest(train_df, train_df.count(), ForestParams(2, 15), task_rows=200)
    assert (
        max(values(forest.predict(train_df.where("id >= 1000")), "rpm_residual")) == 0
    )


def test_training_without_target_leakage(spark, medium_fleet, halves):
    rolling_mean_exprs = ", ".join(f"avg({s}) OVER w AS {s}" for s in SENSORS)
    rolling_means = connect(medium_fleet).sql(
        f"""SELECT id, {rolling_mean_exprs} FROM vehicle_telemetry
        WHERE is_valid AND {" + ".join(SENSORS)} IS NOT NULL WINDOW w AS (
            PARTITION BY device_id ORDER BY date_time, id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
        )"""
    )
    expected_mae = (
        (halves[1].set_index("id")[list(SENSORS)] - rolling_means.df().set_index("id"))
        .abs()
        .mean()
    )
    report = (
        training.train_without_leak(spark, medium_fleet).toPandas().set_index("sensor")
    )
    assert report.rolling_mae.to_dict() == pytest.approx(expected_mae.to_dict())
    assert (report.mae < report.baseline_mae).all()


def test_reloaded_bundle_gives_identical_predictions(spark, small_fleet):
    actual_pdf = training.reload_bundle_predictions(spark, small_fleet).toPandas()
    test_pdf = (
        connect(small_fleet).sql(f"FROM ({SPLIT_FEATURES}) WHERE subset = 'test'").df()
    )
    assert sorted(actual_pdf.id) == sorted(list(test_pdf.id) * 4)
    assert actual_pdf.predicted.equals(actual_pdf.reloaded_predicted)
    assert actual_pdf.threshold.equals(actual_pdf.reloaded_threshold)
    assert actual_pdf.flagged.equals(
        (actual_pdf.reading - actual_pdf.predicted).abs() > actual_pdf.threshold
    )


def test_worse_forest_is_not_promoted(spark, medium_fleet):
    report = training.retrain_and_promote(
        spark, medium_fleet, ForestParams(2, 1)
    ).toPandas()
    report = report.set_index("sensor")
    expected_pdf = connect(medium_fleet).sql(HOLDOUT_ERROR).df().set_index("sensor")
    assert report.stored_mae.to_dict() == pytest.approx(expected_pdf.mae.to_dict())
    assert not report.promoted.any()
    assert (
        report.active_threshold.to_dict() == load_bundle(spark, medium_fleet).thresholds
    )


def test_better_forest_replaces_both_trees_and_thresholds(
    spark, tmp_path, awkward_fleet
):
    readings_path = append_parquet(
        tmp_path / "readings",
        generate_drive_readings("a", 300),
        schemas.READINGS_SCHEMA,
    )
    bundle_path = str(tmp_path / "bundle")
    save_bundle(load_bundle(spark, awkward_fleet), bundle_path)
    report = retrain_and_promote(
        spark, readings_path, bundle_path, TINY_FOREST_SIZE
    ).toPandas()
    assert report.promoted.all() and report.active_threshold.equals(
        report.new_threshold
    )
    assert (
        load_bundle(spark, bundle_path).forest.votes == [TINY_FOREST_SIZE.num_trees] * 4
    )


def test_clean_train_score_scores_latest_clean_reading_per_device(
    spark, medium_fleet, halves
):
    scored_pdf = training.clean_train_score(spark, medium_fleet).toPandas()
    latest_ids = connect(medium_fleet).sql(
        f"SELECT last(id ORDER BY date_time, id) FROM ({CLEAN_READINGS})"
        " GROUP BY device_id HAVING count(*) > 2"
    )
    assert sorted(scored_pdf.telemetry_id) == sorted(
        [reading_id for (reading_id,) in latest_ids.fetchall()] * 4
    )
    for sensor, group in scored_pdf.groupby("sensor"):
        assert (
            group.residual.median()
            < (group.reading - halves[0][sensor].mean()).abs().median()
        )


def test_clean_train_score_resumes_from_failed_stage(spark, tmp_path):
    spike = reading(300, device_id="a", rpm=8000)
    readings_path = append_parquet(
        tmp_path / "readings",
        [*generate_drive_readings("a", 200), spike],
        schemas.READINGS_SCHEMA,
    )
    args = (spark, readings_path, str(tmp_path / "out"), "monday")
    with stopping_at(chains, "train_detector"):
        chains.clean_train_score(*args, size=TINY_FOREST_SIZE)
    for _ in range(2):
        chains.clean_train_score(*args, size=TINY_FOREST_SIZE)
    assert [
        Folder(spark, f"{tmp_path}/out/{name}").version()
        for name in ("clean", "bundle")
    ] == [1, 1]
    assert values(spark.read.parquet(f"{tmp_path}/out/alerts"), "telemetry_id") == [300]


def test_backtest_trains_only_on_earlier_weeks(spark, medium_fleet, table):
    report = training.backtest_weekly_retraining(spark, medium_fleet).collect()
    week_start = table.date_time.dt.to_period("W").dt.start_time.dt.date
    latest_weeks = sorted(set(week_start))[-3:]
    assert sorted(row.week_start for row in report) == sorted(latest_weeks * 4)
    for row in report:
        train_pdf = table[week_start < row.week_start]
        test_pdf = table[week_start == row.week_start]
        assert (row.train_rows, row.test_rows) == (len(train_pdf), len(test_pdf))
        assert (
            row.mae
            < row.baseline_mae
            == compute_baseline_mae(train_pdf, test_pdf, row.sensor)
        )


def test_depth_tuning_validates_on_tail_of_training_set(spark, medium_fleet, halves):
    report = training.tune_forest_depth(spark, medium_fleet).toPandas()
    split_index = len(halves[0]) * 4 // 5
    fit_pdf = halves[0][:split_index]
    validation_pdf = halves[0][split_index:]
    assert set(zip(report.fit_rows, report.validation_rows)) == {
        (len(fit_pdf), len(validation_pdf))
    }
    assert len(report) == 12 and (report.mae < report.baseline_mae).all()
    for sensor, trials in report.groupby("sensor"):
        assert trials.baseline_mae.max() == compute_baseline_mae(
            fit_pdf, validation_pdf, sensor
        )
        assert trials.mae.nunique() == 3 and list(trials.mae[trials.best]) == [
            trials.mae.min()
        ]


def test_feature_importance(spark, medium_fleet, halves):
    report = training.feature_importance(spark, medium_fleet).toPandas()
    assert len(report) == 64
    for sensor, group in report.set_index("feature").groupby("sensor"):
        assert (
            group.importance.sum() == pytest.approx(1) and group.importance.min() >= 0
        )
        assert group.importance[list(FEATURES[:12])].sum() > 0.5
        assert group.sort_values("place").importance.is_monotonic_decreasing
        correlations = halves[0][list(FEATURES)].corrwith(halves[0][sensor])
        assert group.correlation.to_dict() == pytest.approx(correlations.to_dict())


def test_device_models_outperform_baselines(spark, medium_fleet, table):
    report = training.train_device_models(spark, medium_fleet).toPandas()
    eligible_devices = {
        device_id: group
        for device_id, group in table.groupby("device_id")
        if len(group) >= 100
    }
    assert sorted(report.device_id) == sorted(list(eligible_devices) * 4)
    for row in report.itertuples():
        device_pdf = eligible_devices[row.device_id]
        train_pdf = device_pdf[: len(device_pdf) * 4 // 5]
        test_pdf = device_pdf[len(device_pdf) * 4 // 5 :]
        assert (row.train_rows, row.test_rows) == (len(train_pdf), len(test_pdf))
        assert row.baseline_mae == compute_baseline_mae(train_pdf, test_pdf, row.sensor)
    means = report.groupby("sensor")[["mae", "baseline_mae"]].mean()
    assert (means.mae < means.baseline_mae).all()


def test_large_and_small_devices_are_scored_by_their_own_models(
    slicing_spark, tmp_path
):
    rows = (
        generate_drive_readings("big", 400, offset=5000)
        + generate_drive_readings("small", 120, 1000)
        + generate_drive_readings("new", 20, 2000)
    )
    readings_df = make_df(slicing_spark, rows, schemas.READINGS_SCHEMA)
    models, report = train_device_models(readings_df, TINY_FOREST_SIZE, task_rows=200)
    models.save(str(tmp_path))
    scored_df = DeviceModels.load(slicing_spark, str(tmp_path)).score(
        build_training_features(readings_df)
    )
    mae_by_device = dict(scored_df.groupBy("device_id").avg("residual").collect())
    assert mae_by_device.keys() == {"big", "small"} and max(mae_by_device.values()) < 5
    assert report.count() == 8 and max(values(report, "mae")) < 10


def test_forest_is_independent_of_task_size(spark):
    train_df = materialize(
        build_training_features(
            make_df(spark, generate_drive_readings("a", 402), schemas.READINGS_SCHEMA)
        )
    )
    single_task_forest = fit_forest(train_df, 400, ForestParams(2, 8))
    for task_rows, depth in ((90, 8), (20, 2)):
        distributed_forest = fit_forest(
            train_df.repartition(5), 400, ForestParams(2, depth), task_rows
        )
        expected_df = replace(single_task_forest, max_depth=depth).predict(train_df)
        assert sorted(distributed_forest.predict(train_df).collect()) == sorted(
            expected_df.collect()
        )


def test_device_model_is_independent_of_other_devices(spark):
    def train_and_collect(rows, **options):
        models, report = train_device_models(
            make_df(spark, rows, schemas.READINGS_SCHEMA), TINY_FOREST_SIZE, **options
        )
        return [df.where("device_id = 'a'").collect() for df in (models.trees, report)]

    device_rows = generate_drive_readings("a", 250)
    trees, report = train_and_collect(device_rows)
    trees_in_fleet, report_in_fleet = train_and_collect(
        device_rows + generate_drive_readings("b", 300, 1000, 70), task_rows=120
    )
    assert sorted(trees) == sorted(trees_in_fleet)
    assert_same_rows(report, report_in_fleet)


def test_scoring_uses_per_device_trees_and_thresholds(spark, tmp_path):
    leaf = {"speed": 60.0, "coolant_temp": 90.0, "engine_load": 40.0}
    leaf_rpms = [("van", 0, 1800.0), ("van", 1, 2000.0), ("bus", 0, 1000.0)]
    trees = [
        {"device_id": device_id, "tree_id": tree_id, "nodes": [leaf | {"rpm": rpm}]}
        for device_id, tree_id, rpm in leaf_rpms
    ]
    thresholds = [
        {"device_id": device_id, "sensor": sensor, "threshold": threshold}
        for device_id, threshold in (("van", 99.0), ("bus", 1000.0))
        for sensor in SENSORS
    ]
    trees = make_df(spark, trees, f"device_id string, {schemas.TREES_SCHEMA}")
    thresholds = make_df(
        spark, thresholds, f"device_id string, {schemas.THRESHOLDS_SCHEMA}"
    )
    DeviceModels(trees, thresholds).save(f"{tmp_path}/models")
    rows = [reading(n, device_id=("van", "bus", "new")[n % 3]) for n in range(12)]
    readings_path = append_parquet(tmp_path / "readings", rows, schemas.READINGS_SCHEMA)

    scored_df = score_by_device(spark, readings_path, f"{tmp_path}/models")
    columns = ("id", "device_id", "predicted", "residual", "threshold", "flagged")
    assert values(scored_df.where("sensor = 'rpm'"), *columns) == [
        (9, "van", 1900, 100, 99, True),
        (10, "bus", 1000, 1000, 1000, False),
    ]
    assert (
        values(scored_df.where("sensor <> 'rpm'"), "residual", "flagged")
        == [(0, False)] * 6
    )
    features_df = build_training_features(make_df(spark, rows, schemas.READINGS_SCHEMA))
    sharded_predictions_df = predict_by_device(
        trees, features_df, ["id"], task_rows=1, shard_nodes=1
    )
    assert values(sharded_predictions_df, "id", "rpm_pred") == [
        (6, 1900),
        (7, 1000),
        (9, 1900),
        (10, 1000),
    ]


def test_binning_partitions_scale_with_training_set_size(spark, monkeypatch):
    readings_df = make_df(
        spark, generate_drive_readings("a", 202), schemas.READINGS_SCHEMA
    )
    train_df = materialize(build_training_features(readings_df, include_current=False))
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("roadpulse.models.fitting.materialize", materialize_spy)
    fit_forest(train_df, 200, ForestParams(1, 1), task_rows=10)
    assert (
        materialized_dfs[0].rdd.getNumPartitions() >= materialized_dfs[0].count() == 20
    )


def test_each_task_scans_at_most_one_training_block(spark, monkeypatch):
    readings_df = make_df(
        spark, generate_drive_readings("a", 202), schemas.READINGS_SCHEMA
    )
    train_df = materialize(build_training_features(readings_df, include_current=False))
    params = ForestParams(1, 3)
    expected = fit_forest(train_df, 200, params).trees.collect()
    original_scan_level = fitting._scan_level

    def scan_one_block(params, depth, task_rows, batches):
        batches = list(batches)
        if sum(len(batch["rows"].drop_null()) for batch in batches) > 1:
            raise AssertionError(
                "A task got the rows of several blocks, or of one several times"
            )
        return original_scan_level(params, depth, task_rows, batches)

    monkeypatch.setattr(fitting, "_scan_level", scan_one_block)
    monkeypatch.setattr(fitting, "_NODES_PER_BUNDLE", 1)
    actual = fit_forest(train_df, 200, params, task_rows=25).trees.collect()
    assert sorted(actual) == sorted(expected)
