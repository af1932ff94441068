"""Vehicle usage reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadpulse.functions.clock import truncate_to_hour
from roadpulse.functions.sql import all_not_null
from roadpulse.operators.cleaning import get_clean_readings
from roadpulse.operators.features import build_device_series
from roadpulse.operators.frames import with_sql_columns, unpivot_sensors, summarize
from roadpulse.reports.alert_history import mark_alerted
from roadpulse.schemas import SENSORS

TRIP_GAP_SECONDS = 300

# 2^16 registers give distinct counts a standard error of 0.4%.
_SKETCH_BITS = 16


def trip_summaries(
    readings: DataFrame, alerts: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Return one row per trip, sessionizing each device's clean readings on gaps over ``gap_seconds``."""
    trips = build_device_series(readings).runs(
        mark_alerted(get_clean_readings(readings), alerts),
        ["date_time"],
        f"date_time - previous.date_time > INTERVAL {gap_seconds} SECONDS",
    )
    return summarize(
        trips.withColumnRenamed("run_no", "trip_no"),
        ["device_id", "trip_no"],
        start_time="min(date_time)",
        end_time="max(date_time)",
        readings="count(*)",
        idle_readings="count_if(speed = 0 AND rpm > 0)",
        mean_speed="avg(speed)",
        max_rpm="max(rpm)",
        max_coolant_temp="max(coolant_temp)",
        alerted_readings="count_if(alerted)",
    )


def hourly_sensors(distinct_readings: DataFrame) -> DataFrame:
    """Compute each sensor's mean and maximum per device and hour. Supports streaming DataFrames."""
    agg_exprs = {}
    for sensor in SENSORS:
        agg_exprs |= {
            f"mean_{sensor}": f"avg({sensor})",
            f"max_{sensor}": f"max({sensor})",
        }
    with_hour = with_sql_columns(
        distinct_readings, hour_start=truncate_to_hour("date_time")
    )
    return summarize(
        with_hour, ["device_id", "hour_start"], readings="count(*)", **agg_exprs
    )


def approx_active_devices(readings: DataFrame) -> DataFrame:
    """Estimate the distinct active devices per arrival date and trailing seven-day window.

    A single scan builds one HyperLogLog sketch per day. Each window is the union of its daily sketches.
    """
    received = with_sql_columns(
        readings.filter(all_not_null(["device_id", "received_at"])),
        day="date(received_at)",
    )
    # Hash the id first, because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(device_id), {_SKETCH_BITS})"
    daily_sketches = summarize(
        received, ["day"], readings="count(*)", sketch=sketch_expr
    )
    rolling_counts = summarize(
        with_sql_columns(
            daily_sketches,
            received_date="explode(transform(sequence(0, 6), n -> date_add(day, n)))",
        ),
        ["received_date"],
        readings="max(readings) FILTER (WHERE day = received_date)",
        devices="max(hll_sketch_estimate(sketch)) FILTER (WHERE day = received_date)",
        devices_7d="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return rolling_counts.filter("readings IS NOT NULL")


def sensor_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (1, 50, 99)
) -> DataFrame:
    """Compute percentiles of clean readings per device and sensor. Fleet-wide rows have a null device.

    Clean values are bounded integers, so a group's histogram has at most a few thousand entries.
    It is mergeable like a quantile sketch, but is cheaper and has no rank error.
    """
    sensor_values = unpivot_sensors(
        get_clean_readings(readings), ["device_id"], value="{s}"
    )
    device_histogram = summarize(
        sensor_values, ["device_id", "sensor", "value"], copies="count(*)"
    )
    fleet_histogram = summarize(
        device_histogram, ["sensor", "value"], copies="sum(copies)"
    )
    partition_clause = "PARTITION BY device_id, sensor"
    cumulative_counts = with_sql_columns(
        device_histogram.unionByName(fleet_histogram, allowMissingColumns=True),
        readings=f"sum(copies) OVER ({partition_clause})",
        through=f"sum(copies) OVER ({partition_clause} ORDER BY value)",
    )
    quantile_exprs = {
        f"p{percentile:02d}": f"min(value) FILTER (WHERE 100 * through >= {percentile} * readings)"
        for percentile in percentiles
    }
    return summarize(
        cumulative_counts, ["device_id", "sensor", "readings"], **quantile_exprs
    )
