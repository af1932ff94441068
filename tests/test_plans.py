"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from roadpulse.operators.cleaning import get_clean_readings
from roadpulse.queries import boxes, scoring
from roadpulse.sources.fleet import read_table


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        boxes.held_state,
        boxes.power_episodes,
        boxes.gnss_outages,
        scoring.training_features,
        scoring.predict_sensors,
    ],
)
def test_query_shuffles_once_without_hot_keys(spark, small_fleet, plan, query):
    assert len(re.findall(r"\(\d+\) Exchange", plan(query(spark, small_fleet)))) == 1


def test_filters_and_projections_are_pushed_down(spark, small_fleet, plan):
    decode_plan = plan(boxes.decode_obd_frames(spark, small_fleet))
    assert "EqualTo(kind,can)" in decode_plan and "EqualTo(can_id,2024)" in decode_plan
    assert "line:string" not in decode_plan

    assert "EqualTo(is_valid,true)" in plan(
        scoring.training_features(spark, small_fleet)
    )
    cleaning_plan = plan(
        get_clean_readings(read_table(spark, small_fleet, "vehicle_telemetry"))
    )
    assert (
        "LessThanOrEqual(rpm,9000)" in cleaning_plan
        and "received_at" not in cleaning_plan
    )


@pytest.mark.parametrize(
    "query",
    [boxes.held_state, boxes.power_episodes, scoring.scoring_features],
)
def test_hot_keys_are_sliced_without_python_udfs_or_cross_joins(
    slicing_spark, awkward_fleet, plan, query
):
    physical_plan = plan(query(slicing_spark, awkward_fleet))
    assert re.search(
        r"hashpartitioning\(device_id#\d+, (boot_id#\d+L, )?_slice", physical_plan
    )
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|from_json", physical_plan
    )


@pytest.mark.parametrize("query", [boxes.power_episodes, boxes.gnss_outages])
def test_slicing_adds_no_extra_scan(slicing_spark, awkward_fleet, plan, query):
    physical_plan = plan(query(slicing_spark, awkward_fleet))
    assert (
        "_slice" in physical_plan
        and len(re.findall(r"\(\d+\) Scan parquet", physical_plan)) == 1
    )
