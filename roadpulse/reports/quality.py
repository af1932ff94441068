"""Data quality reports on rows removed by cleaning and on faults that cleaning does not detect."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import rules
from roadpulse.functions.clock import seconds_between
from roadpulse.functions.geo import HAS_POSITION, distance_km
from roadpulse.functions.rules import DEFAULT_LIMITS, SensorLimits
from roadpulse.functions.sql import (
    all_of,
    any_of,
    comma_separated,
    all_not_null,
    quote,
    struct,
)
from roadpulse.operators.cleaning import (
    CLEANING_COUNTS,
    validate_and_flag_duplicates,
    get_clean_readings,
)
from roadpulse.operators.features import READING_KEY, build_device_series
from roadpulse.operators.frames import (
    with_sql_columns,
    create_small_df,
    summarize,
    replace_nan_with_null,
)
from roadpulse.operators.quantiles import exact_quantiles
from roadpulse.operators.series import Series
from roadpulse.schemas import POSITION, READING_FIELDS, SENSORS


def cleaning_summary(
    readings: DataFrame, limits: SensorLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Aggregate cleaning counts by ``scope``: overall, per received date and per device."""
    validated = with_sql_columns(
        validate_and_flag_duplicates(readings, limits),
        received_date="date(received_at)",
    )
    keys = ["received_date", "device_id"]
    # Add a row of zeros so that empty input still produces a total.
    zero_row = readings.sparkSession.range(1).selectExpr(
        *(f"0L AS {n}" for n in CLEANING_COUNTS)
    )
    counts = summarize(validated, keys, **CLEANING_COUNTS).unionByName(
        zero_row, allowMissingColumns=True
    )
    scope_expr = "CASE grouping_id() WHEN 1 THEN 'day' WHEN 2 THEN 'device' ELSE 'total' END AS scope"
    return (
        counts.groupingSets([[], ["received_date"], ["device_id"]], *keys)
        .agg(F.expr(scope_expr), *(F.sum(name).alias(name) for name in CLEANING_COUNTS))
        .filter("loaded > 0 OR scope = 'total'")
        .select("scope", *keys, *CLEANING_COUNTS)
    )


def rule_violations(
    readings: DataFrame, limits: SensorLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count violations per validation rule, including range violations masked by a missing field.

    ``sole_rows`` counts the rows that violate no other rule.
    """
    checks = [
        (field, "missing", f"{field} IS NULL", "NULL") for field in READING_FIELDS
    ]
    for field, (low, high) in limits.ranges().items():
        checks.append((field, "below", f"{field} < {low}", field))
        checks.append((field, "above", f"{field} > {high}", field))

    violation_exprs = comma_separated(
        f"IF({condition}, struct({rule_id} AS rule, double({value}) AS value), NULL)"
        for rule_id, (_, _, condition, value) in enumerate(checks)
    )
    violations = (
        replace_nan_with_null(readings.filter(f"NOT {rules.is_valid_reading(limits)}"))
        .selectExpr("device_id", f"array_compact(array({violation_exprs})) AS failed")
        .selectExpr("device_id", "size(failed) = 1 AS sole", "inline(failed)")
    )
    count_exprs = {
        "failing_rows": "count(*)",
        "devices": "count(DISTINCT device_id)",
        "sole_rows": "count_if(sole)",
    }
    rule_stats = summarize(
        violations, ["rule"], lowest="min(value)", highest="max(value)", **count_exprs
    )
    rule_rows = [
        (rule_id, field, failure)
        for rule_id, (field, failure, _, _) in enumerate(checks)
    ]
    all_rules = create_small_df(
        readings.sparkSession, rule_rows, "rule int, field string, failure string"
    )
    return all_rules.join(rule_stats, "rule", "left").selectExpr(
        "field",
        "failure",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        "IF(failure = 'below', lowest, highest) AS worst_value",
    )


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Find timestamps at which a device still has multiple distinct readings after cleaning."""
    differing_exprs = comma_separated(
        f"IF(min({f}) <> max({f}), '{f}', NULL)" for f in (*SENSORS, *POSITION)
    )
    timestamp_stats = summarize(
        get_clean_readings(readings),
        ["device_id", "date_time"],
        variants="count(*)",
        first_id="min(id)",
        last_id="max(id)",
        differing_fields=f"concat_ws(',', {differing_exprs})",
    )
    return timestamp_stats.filter("variants > 1")


def frozen_sensor_runs(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find runs of clean readings with no sensor change, a sign of a device repeating stale values."""
    runs = build_device_series(readings).runs(
        get_clean_readings(readings),
        SENSORS,
        any_of(f"{sensor} <> previous.{sensor}" for sensor in SENSORS),
        first_id="id",
        opening=struct(["date_time", *POSITION]),
    )
    # Almost all runs have one row. Filtering out each run's first row avoids shuffling those runs.
    summary = summarize(
        runs.filter("id <> first_id"),
        ["device_id", "first_id"],
        start_time="min(opening.date_time)",
        end_time="max(date_time)",
        readings="count(*) + 1",
        all_zero=f"bool_and({all_of(f'{sensor} = 0' for sensor in SENSORS)})",
        moved=f"bool_or({any_of(f'{field} <> opening.{field}' for field in POSITION)})",
    )
    return summary.filter(f"readings >= {min_readings}")


def position_jumps(
    readings: DataFrame, limits: SensorLimits = DEFAULT_LIMITS, tolerance_km: float = 1
) -> DataFrame:
    """Find clean readings too far from the previous position to reach at the maximum valid speed."""
    with_position = get_clean_readings(readings, limits).filter(HAS_POSITION)
    with_previous = build_device_series(readings).previous(
        with_position, ["id", "date_time", *POSITION]
    )
    movements = with_previous.filter("previous IS NOT NULL").selectExpr(
        *READING_KEY,
        "previous.id AS previous_id",
        f"{distance_km('previous', struct(POSITION))} AS distance_km",
        f"{seconds_between('previous.date_time', 'date_time')} AS gap_seconds",
    )
    _, max_speed = limits.speed
    return movements.filter(
        f"distance_km > greatest({tolerance_km}, {max_speed} * gap_seconds / 3600)"
    )


def upload_delays(readings: DataFrame) -> DataFrame:
    """Compute upload latency statistics and out-of-order counts per received date."""
    timestamped = readings.filter(
        all_not_null(["device_id", "date_time", "received_at"])
    )
    delays = with_sql_columns(
        timestamped,
        received_date="date(received_at)",
        delay=seconds_between("date_time", "received_at"),
    )
    # Break received_at ties by event time, so rows received together do not count as out of order.
    arrivals = Series.of(timestamped, ["device_id"], ["received_at", "date_time", "id"])
    daily_stats = summarize(
        arrivals.running(delays, newest=("max", "date_time")),
        ["received_date"],
        max_seconds="max(delay)",
        early_rows="count_if(delay < 0)",
        out_of_order_rows="count_if(newest > date_time)",
    )
    quantiles = summarize(
        exact_quantiles(delays, ["received_date"], "delay", [0.5, 0.99]),
        ["received_date"],
        readings="max(size)",
        median_seconds="min_by(quantile, level)",
        p99_seconds="max_by(quantile, level)",
    )
    return quantiles.join(daily_stats, "received_date")


def audit_reason_report(audit: DataFrame) -> DataFrame:
    """Count audited readings by removal date, reason category and field.

    Only the earliest audit entry for each reading is used.
    """
    first_entries = summarize(
        audit,
        ["original_id"],
        entry="min(struct(removed_at, id, device_id, invalid_reason))",
    )
    separator = quote(re.escape(rules.REASON_SEPARATOR))
    reasons_expr = f"transform(split(entry.invalid_reason, {separator}), m -> {_classify_reason_expr('m')})"
    classified = first_entries.selectExpr(
        "date(entry.removed_at) AS removed_date",
        "entry.device_id",
        f"inline(array_distinct({reasons_expr}))",
    )
    return summarize(
        classified,
        ["removed_date", "category", "field"],
        readings="count(*)",
        devices="count(DISTINCT device_id)",
    )


def _classify_reason_expr(message: str) -> str:
    """Build a SQL expression that maps one ``invalid_reason`` message to its category and field."""

    def reason_struct(category: str, field: str = "''") -> str:
        return f"struct('{category}' AS category, {field} AS field)"

    missing_prefix = f"{rules.MISSING_LABEL}: "
    cases = {
        f"startswith({message}, {quote(missing_prefix)})": reason_struct(
            "missing", f"substr({message}, {len(missing_prefix) + 1})"
        ),
        f"{message} = {quote(rules.DUPLICATE_REASON)}": reason_struct("duplicate"),
    }
    for field, label in rules.RANGE_LABELS.items():
        cases[f"startswith({message}, {quote(f'{label}: ')})"] = reason_struct(
            "range", quote(field)
        )
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases.items()
    )
    return f"CASE {branches} ELSE {reason_struct('other')} END"
