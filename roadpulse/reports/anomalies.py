"""Reports on detected anomalies and their causes."""

from pyspark.sql import DataFrame

from roadpulse.functions.clock import seconds_between, week_start
from roadpulse.functions.sql import comma_separated, all_not_null, struct
from roadpulse.models.bundle import ModelBundle
from roadpulse.operators import recent
from roadpulse.operators.features import (
    BY_TRACK,
    LAGS,
    READING_KEY,
    ROLLING_ROWS,
    TIME_ORDER,
    build_device_series,
    build_scoring_features,
)
from roadpulse.operators.frames import (
    with_sql_columns,
    unpivot_sensors,
    summarize,
    replace_nan_with_null,
)
from roadpulse.operators.joins import look_up
from roadpulse.operators.numbering import with_row_numbers
from roadpulse.operators.series import Series
from roadpulse.operators.tracks import assign_tracks
from roadpulse.schemas import POSITION, SENSORS
from roadpulse.sources.workspace import materialize

EPISODE_GAP_SECONDS = 300

_DAILY_RUN_KEY = ["device_id", "run_date"]


def fleet_status(readings: DataFrame, scored: DataFrame) -> DataFrame:
    """Return one numbered status row per device with fleet totals, most severe alerts first.

    ``scored`` holds the scoring result for each device that has a complete reading. The output is
    ordered by ``line_no``.
    """
    devices = readings.filter("device_id IS NOT NULL").select("device_id").distinct()
    scores = scored.select("device_id", "id", "is_anomalous", "anomaly_score", "status")
    device_states = with_sql_columns(
        devices.join(scores, "device_id", "left"),
        state="IF(is_anomalous IS NULL, 'unscored', IF(is_anomalous, 'alert', 'normal'))",
        mildness="-anomaly_score",
    )
    numbered, _ = with_row_numbers(device_states, ["state", "mildness", "device_id"])
    state_counts = dict(numbered.groupBy("state").count().collect())
    return numbered.selectExpr(
        "row_no AS line_no",
        "device_id",
        "state",
        "id AS telemetry_id",
        "anomaly_score",
        "status",
        *(
            f"{state_counts.get(state, 0)}L AS {state}_devices"
            for state in ("alert", "normal", "unscored")
        ),
    )


def recheck_shared_alerts(readings: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Score readings of shared device ids twice, with lag features per device id and per track.

    ``outcome`` identifies the alerts that mixing vehicles' lags caused (withdrawn) or masked (new).
    """
    shared_readings = materialize(assign_tracks(readings).filter("shared"))
    mixed_scores = bundle.score(bundle.features(shared_readings)).selectExpr(
        "id", "anomaly_score AS mixed_score"
    )
    track_scores = bundle.score(bundle.features(shared_readings, BY_TRACK)).selectExpr(
        "id", "anomaly_score AS track_score", "is_anomalous"
    )
    outcome_expr = (
        "CASE WHEN is_anomalous IS NULL THEN 'unscored'"
        " WHEN is_anomalous THEN IF(mixed_score IS NULL, 'new', 'confirmed')"
        " ELSE IF(mixed_score IS NULL, 'normal', 'withdrawn') END AS outcome"
    )
    joined = shared_readings.join(mixed_scores, "id", "left").join(
        track_scores, "id", "left"
    )
    return joined.selectExpr(
        "id", "device_id", "track", "mixed_score", "track_score", outcome_expr
    )


def scoring_coverage(readings: DataFrame) -> DataFrame:
    """Return, per device, the reading selected for scoring and how far it lags the latest one."""
    reading_stats = summarize(
        readings.filter("device_id IS NOT NULL"),
        ["device_id"],
        readings="count(*)",
        newest_time="max(date_time)",
    )
    complete_stats = summarize(
        build_scoring_features(readings),
        ["device_id"],
        complete="count(*)",
        scored=f"max(struct({comma_separated(TIME_ORDER)}))",
    )
    return reading_stats.join(complete_stats, "device_id", "left").selectExpr(
        "device_id",
        "readings",
        "coalesce(complete, 0) AS complete_readings",
        "newest_time",
        "scored.id AS scored_id",
        "scored.date_time AS scored_time",
        f"{seconds_between('scored.date_time', 'newest_time')} AS behind_seconds",
    )


def anomaly_episodes(
    readings: DataFrame, bundle: ModelBundle, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Group consecutive flagged readings into per-sensor episodes: sustained faults or single spikes."""
    device_series = build_device_series(readings)
    numbered = device_series.numbered(
        build_scoring_features(readings, bundle.include_current, device_series),
        "row_no",
    )
    passthrough_cols = [*READING_KEY, "row_no"]
    sensor_rows = unpivot_sensors(
        bundle.score(numbered, passthrough_cols).filter("is_anomalous"),
        passthrough_cols,
        flagged="{s}_flagged",
        residual="{s}_residual",
    )
    # Gaps in the row numbers mark normal readings, so only flagged rows need another shuffle.
    flagged = materialize(sensor_rows.filter("flagged"))
    episodes = Series.of(flagged, ["device_id", "sensor"], ["row_no"]).runs(
        flagged,
        ["row_no", "date_time"],
        "row_no > previous.row_no + 1"
        f" OR date_time - previous.date_time > INTERVAL {gap_seconds} SECONDS",
        first_id="id",
    )
    return summarize(
        episodes,
        ["device_id", "sensor", "first_id"],
        start_time="min(date_time)",
        end_time="max(date_time)",
        readings="count(*)",
        peak_residual="max(residual)",
    )


def weekly_worst_devices(
    readings: DataFrame, bundle: ModelBundle, top_n: int = 10
) -> DataFrame:
    """Return each week's ``top_n`` devices by anomalous reading count, to prioritize maintenance."""
    scored = with_sql_columns(
        bundle.score(bundle.features(readings)), week_start=week_start("date_time")
    )
    weekly_stats = summarize(
        scored,
        ["week_start", "device_id"],
        readings="count(*)",
        anomalous="count_if(is_anomalous)",
        worst_score="max(anomaly_score)",
    )
    rank_order = "anomalous DESC, readings, device_id"
    ranked = with_sql_columns(
        weekly_stats.filter("anomalous > 0"),
        place=f"row_number() OVER (PARTITION BY week_start ORDER BY {rank_order})",
    )
    return ranked.filter(f"place <= {top_n}").select(
        "week_start", "place", "device_id", "readings", "anomalous", "worst_score"
    )


def explain_alerts(readings: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Return the feature contributions to the prediction for each flagged sensor of a current alert."""
    latest_features = recent.get_latest_features(readings, bundle.include_current)
    scored = bundle.score(latest_features, [*READING_KEY, *bundle.forest.features])
    alerts = with_sql_columns(
        scored.filter("is_anomalous"),
        telemetry_id="id",
        flagged=f"array({comma_separated(f'IF({s}_flagged, {s!r}, NULL)' for s in SENSORS)})",
    )
    contributions = bundle.forest.contributions(
        alerts, ["telemetry_id", "device_id", "flagged"]
    )
    return contributions.filter("array_contains(flagged, sensor)").drop("flagged")


def replay_daily_scoring(
    readings: DataFrame, bundle: ModelBundle, tail_rows: int = recent.TAIL_ROWS
) -> DataFrame:
    """Replay nightly scoring for each device, using only the rows received by each run date.

    Each run's tail (its latest ``tail_rows`` rows) is the previous tail merged with that day's
    arrivals. Older history is searched only for runs that the tail cannot resolve, and only as far
    back as needed.
    """
    received = with_sql_columns(
        replace_nan_with_null(
            readings.filter(all_not_null(["device_id", "received_at"]))
        ),
        run_date="date(received_at)",
    )
    daily_runs = materialize(
        recent.find_latest_in_tail(_build_daily_tails(received, tail_rows), tail_rows)
    )
    selected = daily_runs.filter("decided").drop("decided")
    unresolved_runs = daily_runs.filter("NOT decided").select(*_DAILY_RUN_KEY)
    if not unresolved_runs.isEmpty():
        candidates = materialize(get_candidate_rows(received, unresolved_runs))
        selected = selected.unionByName(
            recent.find_latest_in_history(candidates, _DAILY_RUN_KEY)
        )

    features = recent.features_from_history(
        selected, _DAILY_RUN_KEY, bundle.include_current
    )
    first_alert_date_expr = (
        "min(IF(is_anomalous, run_date, NULL)) OVER (PARTITION BY id)"
    )
    return bundle.score(features, [*_DAILY_RUN_KEY, "id"]).selectExpr(
        *_DAILY_RUN_KEY,
        "id AS telemetry_id",
        "is_anomalous",
        "anomaly_score",
        f"run_date <=> {first_alert_date_expr} AS is_new_alert",
    )


def get_candidate_rows(received: DataFrame, daily_runs: DataFrame) -> DataFrame:
    """Return, per daily run, the range of rows received so far that contains its latest complete one.

    The range ends at the latest reading that could be complete. It starts at the lookback window of
    the latest complete reading that late data can no longer change. Unless late rows are still to
    arrive in between, these are the same reading, no matter how long ago a sensor stopped reporting.
    """
    sort_key = struct(TIME_ORDER)
    sensors_not_null = all_not_null(SENSORS)

    def build_lookback_exprs(window: str) -> dict[str, str]:
        lag_window = (
            f"OVER ({window} ROWS BETWEEN {len(LAGS)} PRECEDING AND 1 PRECEDING)"
        )
        history_window = f"OVER ({window} ROWS {ROLLING_ROWS} PRECEDING)"
        return {
            "spoilt_since": f"min(IF({sensors_not_null}, NULL, run_date)) {lag_window}",
            "has_lags": f"count_if({sensors_not_null}) {lag_window} = {len(LAGS)}",
            "settled_on": f"max(run_date) {history_window}",
            "reach": f"min({sort_key}) {history_window}",
        }

    timestamped = received.filter("date_time IS NOT NULL").select(
        *_DAILY_RUN_KEY, *recent.TAIL_COLUMNS
    )
    devices = materialize(daily_runs.select("device_id").distinct())
    device_rows = materialize(look_up(timestamped, devices, ["device_id"]))
    with_lookback = build_device_series(device_rows).look_back(
        device_rows, ROLLING_ROWS, build_lookback_exprs
    )
    possibly_complete = with_lookback.filter(
        all_not_null([*SENSORS, *POSITION])
    ).filter("has_lags OR spoilt_since > run_date")
    bound_updates = possibly_complete.selectExpr(
        "device_id",
        f"stack(2, run_date, NULL, {sort_key}, settled_on, IF(has_lags, reach, NULL), NULL)"
        " AS (run_date, oldest, newest)",
    )
    daily_bounds = summarize(
        bound_updates.unionByName(
            with_sql_columns(daily_runs, wanted="true"), allowMissingColumns=True
        ),
        _DAILY_RUN_KEY,
        **{name: f"max({name})" for name in ("oldest", "newest", "wanted")},
    )
    # Each window partition has at most one row per calendar day, regardless of reading volume.
    running_window = "OVER (PARTITION BY device_id ORDER BY run_date)"
    running_bounds = with_sql_columns(
        daily_bounds,
        oldest=f"max(oldest) {running_window}",
        newest=f"max(newest) {running_window}",
    )
    ranges = summarize(
        running_bounds.filter("wanted AND newest IS NOT NULL"),
        ["device_id", "oldest", "newest"],
        nights="collect_list(run_date)",
    )
    rows_in_range = look_up(device_rows, materialize(ranges), ["device_id"]).filter(
        f"{sort_key} <= newest AND (oldest IS NULL OR {sort_key} >= oldest)"
    )
    run_dates_expr = "explode(filter(nights, night -> night >= run_date)) AS night"
    return rows_in_range.selectExpr(
        "device_id", *recent.TAIL_COLUMNS, run_dates_expr
    ).withColumnRenamed("night", "run_date")


def _build_daily_tails(received: DataFrame, tail_rows: int) -> DataFrame:
    """Return, per device and arrival date, the latest ``tail_rows`` rows received up to that date.

    Each device's group holds at most ``tail_rows`` rows per calendar day, regardless of reading volume.
    """
    # A row with a null timestamp still creates a run date, but is excluded from every tail.
    daily_tails = with_sql_columns(
        recent.collect_tails(received, _DAILY_RUN_KEY, tail_rows),
        tail="filter(tail, r -> r.date_time IS NOT NULL)",
    )
    sorted_tails_expr = "sort_array(collect_list(struct(run_date, tail)))"
    device_tails = summarize(daily_tails, ["device_id"], days=sorted_tails_expr)
    merged_tail_expr = recent.latest_n_expr(
        "concat(element_at(nights, -1).tail, day.tail)", tail_rows
    )
    return device_tails.selectExpr(
        "device_id",
        "inline(aggregate(slice(days, 2, size(days)), slice(days, 1, 1),"
        " (nights, day) -> array_append(nights,"
        f" struct(day.run_date AS run_date, {merged_tail_expr} AS tail))))",
    )
