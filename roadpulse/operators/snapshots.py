"""Forward-fill device state between events and sample it into periodic snapshot records."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from roadpulse.functions.parsing import parse_satellite_time
from roadpulse.functions.sql import comma_separated, all_not_null, struct
from roadpulse.operators.decoding import GNSS_FIELDS, parse_gnss, extract_state_changes
from roadpulse.operators.frames import (
    with_sql_columns,
    repartition_for_tasks,
    summarize,
    compute_task_count,
)
from roadpulse.operators.joins import look_up
from roadpulse.operators.series import Series
from roadpulse.schemas import BOOT_KEY, EVENT_KEY, EVENT_ORDER, POSITION, SENSORS
from roadpulse.sources.workspace import materialize

SAVE_INTERVAL_MS = 60_000

# Default state at power-on.
INITIAL_STATE = {
    **dict.fromkeys(SENSORS, "0"),
    "fix": "false",
    "gps_time": "''",
    "latitude": "'0'",
    "longitude": "'0'",
    "power_fail": "false",
}

# A GNSS time shorter than yyyyMMddHHmmss is not used as a record's timestamp.
MIN_STAMP_LENGTH = 14

_STATE_FIELDS = (*SENSORS, "fix", "place", "power_fail")
_GNSS_STATE_FIELDS = ("fix", "place")
_TICK_KEY = (*BOOT_KEY, "tick_ms")
_LAST_CHANGE_AGGS = {
    field: f"max(struct(uptime_ms, seq, {field} AS value)) FILTER (WHERE {field} IS NOT NULL)"
    for field in _STATE_FIELDS
}

# Uptime is a 32-bit millisecond counter, so a boot spans at most 71,583 minutes regardless of its
# event count. This bounds the partition size, so a plain window over a boot's ticks is safe.
_BOOT_TICK_WINDOW = f"PARTITION BY {comma_separated(BOOT_KEY)} ORDER BY tick_ms"


def forward_fill_state(log: DataFrame) -> DataFrame:
    """Return the full device state after each distinct event. Filled values never expire."""
    boot_series = Series.of(log, BOOT_KEY, EVENT_ORDER)
    changes = boot_series.distinct(extract_state_changes(log))
    filled = boot_series.running(
        changes, **{field: ("last", field) for field in _STATE_FIELDS}
    )
    return filled.selectExpr(*EVENT_KEY, *_state_column_exprs(lambda field: field))


def forward_fill_state_at(
    log: DataFrame, events: DataFrame, interval_ms: int
) -> DataFrame:
    """Add the forward-filled state after each of ``events``, which must be over an interval apart.

    This is much cheaper than ``forward_fill_state``: the log is pre-aggregated into the segments
    before and after each interval's target event, and only those segments are sorted.
    """
    period_expr = f"uptime_ms div {interval_ms} AS period"
    target_events = materialize(
        events.selectExpr(*BOOT_KEY, period_expr, f"{struct(events.columns)} AS event")
    )
    changes = extract_state_changes(log, [*EVENT_KEY, "kind"]).selectExpr(
        "*", period_expr
    )
    period_key = [*BOOT_KEY, "period"]
    boundaries = target_events.selectExpr(
        *period_key, "struct(event.uptime_ms, event.seq) AS mark"
    )
    flagged_changes = with_sql_columns(
        look_up(changes, boundaries, period_key, "left"),
        is_after="struct(uptime_ms, seq) > mark",
    )
    num_tasks = compute_task_count(log.sparkSession, log.count())
    segments = _aggregate_last_changes(
        flagged_changes, [*period_key, "is_after"], num_tasks
    )
    window = f"PARTITION BY {comma_separated(BOOT_KEY)} ORDER BY period, is_after"
    filled = with_sql_columns(
        segments, **{c: f"last({c}, true) OVER ({window})" for c in _STATE_FIELDS}
    )
    event_states = filled.filter("NOT is_after").selectExpr(
        *period_key, *_state_column_exprs(lambda field: f"{field}.value")
    )
    return event_states.join(target_events, period_key).select(
        "event.*", *INITIAL_STATE
    )


def sampling_tick_expr(interval_ms: int = SAVE_INTERVAL_MS) -> str:
    """Return SQL that rounds an event's uptime up to a positive multiple of the interval."""
    if interval_ms < 1:
        raise ValueError("The interval must be at least one millisecond")
    return f"greatest((uptime_ms + {interval_ms - 1}) div {interval_ms}, 1) * {interval_ms}"


def tick_digests(log: DataFrame, interval_ms: int = SAVE_INTERVAL_MS) -> DataFrame:
    """Return the last change to each state field for every boot and tick that has events.

    These partial states are max aggregates, so they reduce the log before the shuffle and are
    unaffected by duplicate or out-of-order events.
    """
    changes = with_sql_columns(
        extract_state_changes(log, [*EVENT_KEY, "kind"]),
        tick_ms=sampling_tick_expr(interval_ms),
    )
    return _aggregate_last_changes(
        changes, _TICK_KEY, compute_task_count(log.sparkSession, log.count())
    )


def merge_partial_states(partial_states: DataFrame) -> DataFrame:
    """Merge partial states computed from different subsets of the log."""
    return summarize(
        partial_states,
        _TICK_KEY,
        **{c: f"max({c})" for c in ("last_uptime_ms", *_STATE_FIELDS)},
    )


def snapshots_from_partial_states(
    partial_states: DataFrame, interval_ms: int = SAVE_INTERVAL_MS
) -> DataFrame:
    """Forward-fill the state to every tick up to each boot's last event, including empty ticks.

    ``stalest_ms`` is the age of the oldest sensor value, or null until all four have been decoded.
    """
    tick_ranges = with_sql_columns(
        partial_states,
        first_tick=f"IF(row_number() OVER ({_BOOT_TICK_WINDOW}) = 1, {interval_ms}, tick_ms)",
        until=f"coalesce(lead(tick_ms) OVER ({_BOOT_TICK_WINDOW}) - {interval_ms}, last_uptime_ms)",
        **{
            field: f"last({field}, true) OVER ({_BOOT_TICK_WINDOW})"
            for field in _STATE_FIELDS
        },
    ).filter("first_tick <= until")
    ticks = tick_ranges.selectExpr(
        "*", f"explode(sequence(first_tick, until, {interval_ms}L)) AS tick"
    )
    filled = ticks.selectExpr(
        *BOOT_KEY,
        "tick",
        *(f"IF(tick >= tick_ms, {field}, NULL) AS {field}" for field in _STATE_FIELDS),
    )
    oldest_uptime_expr = (
        f"least({comma_separated(f'{sensor}.uptime_ms' for sensor in SENSORS)})"
    )
    return filled.selectExpr(
        *BOOT_KEY,
        "tick AS tick_ms",
        *_state_column_exprs(lambda field: f"{field}.value"),
        f"IF({all_not_null(SENSORS)}, tick - {oldest_uptime_expr}, NULL) AS stalest_ms",
    )


def build_periodic_snapshots(
    log: DataFrame, interval_ms: int = SAVE_INTERVAL_MS
) -> DataFrame:
    """Sample each boot's forward-filled state at every multiple of the interval."""
    return snapshots_from_partial_states(tick_digests(log, interval_ms), interval_ms)


def encode_records(states: DataFrame, uptime: str = "tick_ms") -> DataFrame:
    """Add the seven-field text ``record``, its timestamp ``stamp`` and a ``from_uptime`` flag."""
    flagged = with_sql_columns(
        states, from_uptime=f"NOT (fix AND length(gps_time) >= {MIN_STAMP_LENGTH})"
    )
    timestamped = with_sql_columns(
        flagged, stamp=f"IF(from_uptime, string({uptime}), gps_time)"
    )
    fields = comma_separated(
        f"string({field})" for field in ("stamp", *SENSORS, *POSITION)
    )
    return with_sql_columns(timestamped, record=f"concat_ws(',', {fields})")


def queue_records(log: DataFrame, interval_ms: int = SAVE_INTERVAL_MS) -> DataFrame:
    """Return the records that devices queue. Low-power snapshots are permanently dropped."""
    powered_snapshots = build_periodic_snapshots(log, interval_ms).filter(
        "NOT power_fail"
    )
    return encode_records(powered_snapshots).select(
        *_TICK_KEY, "stamp", "from_uptime", "record"
    )


def recover_record_times(
    log: DataFrame, interval_ms: int = SAVE_INTERVAL_MS
) -> DataFrame:
    """Derive wall-clock times for uptime-stamped records from the boot's nearest GNSS time.

    Ties go to the earliest report. The time is null if the boot has no valid GNSS time.
    """
    gnss_reports = with_sql_columns(
        parse_gnss(log).filter("fix"),
        clock=parse_satellite_time("gps_time"),
        tick_ms=sampling_tick_expr(interval_ms),
    ).filter("clock IS NOT NULL")
    report_struct = "struct(uptime_ms, seq, clock)"
    anchors = summarize(
        gnss_reports,
        _TICK_KEY,
        opening=f"min({report_struct})",
        closing=f"min_by({report_struct}, struct(-uptime_ms, seq))",
    )
    uptime_records = (
        queue_records(log, interval_ms)
        .filter("from_uptime")
        .select(*_TICK_KEY, "from_uptime")
    )
    lookahead_window = (
        f"{_BOOT_TICK_WINDOW} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    with_anchors = with_sql_columns(
        uptime_records.join(anchors, list(_TICK_KEY), "full"),
        behind=f"last(closing, true) OVER ({_BOOT_TICK_WINDOW})",
        ahead=f"last(opening, true) OVER ({lookahead_window})",
    ).filter("from_uptime")
    next_is_closer = (
        "behind IS NULL OR ahead.uptime_ms - tick_ms < tick_ms - behind.uptime_ms"
    )
    return with_sql_columns(
        with_anchors, anchor=f"IF({next_is_closer}, ahead, behind)"
    ).selectExpr(
        *_TICK_KEY,
        "anchor.seq AS anchor_seq",
        "tick_ms - anchor.uptime_ms AS offset_ms",
        "anchor.clock + INTERVAL '0.001' SECOND * (tick_ms - anchor.uptime_ms) AS date_time",
    )


def _aggregate_last_changes(
    changes: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Return ``last_uptime_ms`` and the last change to each state field per key.

    Aggregating a struct or string makes Spark use a sort aggregate, which sorts a task's entire
    input. Only GNSS reports need that. All other events use a hash aggregate, ordered by a single
    number that packs the low bits of uptime and ``seq``. The high bits are added to the grouping
    key, which keeps the ordering exact.
    """
    non_gnss_changes = with_sql_columns(
        changes.filter("NOT kind <=> 'gnss'"),
        high_ms="shiftright(uptime_ms, 31)",
        high_seq="shiftright(seq, 32)",
        position=f"shiftleft(uptime_ms & {2**31 - 1}L, 32) | coalesce(seq & {2**32 - 1}L, 0L)",
    )
    non_gnss_aggs = {}
    for field in (field for field in _STATE_FIELDS if field not in _GNSS_STATE_FIELDS):
        uptime_ms, seq, value = (
            f"max_by({column}, position) FILTER (WHERE {field} IS NOT NULL)"
            for column in (*EVENT_ORDER, field)
        )
        change_struct = struct(
            [f"{uptime_ms} AS uptime_ms", f"{seq} AS seq", f"{value} AS value"]
        )
        non_gnss_aggs[field] = f"IF({value} IS NULL, NULL, {change_struct})"
    uptime_agg = {"last_uptime_ms": "max(uptime_ms)"}
    non_gnss_partials = summarize(
        non_gnss_changes, [*keys, "high_ms", "high_seq"], **uptime_agg, **non_gnss_aggs
    )
    gnss_aggs = {field: _LAST_CHANGE_AGGS[field] for field in _GNSS_STATE_FIELDS}
    # Salt the key with the input partition id so a burst of reports in one tick does not cause skew.
    gnss_changes = with_sql_columns(
        changes.filter("kind = 'gnss'"), source="spark_partition_id()"
    )
    salted_keys = [*keys, "source"]
    gnss_partials = summarize(
        repartition_for_tasks(gnss_changes, salted_keys, num_tasks),
        salted_keys,
        **uptime_agg,
        **gnss_aggs,
    )
    partials = non_gnss_partials.unionByName(
        gnss_partials, allowMissingColumns=True
    ).repartition(*BOOT_KEY)
    final_aggs = {column: f"max({column})" for column in (*uptime_agg, *_STATE_FIELDS)}
    return summarize(
        repartition_for_tasks(partials, BOOT_KEY, num_tasks), keys, **final_aggs
    )


def _state_column_exprs(field_expr: Callable[[str], str]) -> list[str]:
    """Build the state column expressions from ``field_expr``, filling nulls with power-on defaults."""
    gnss_exprs = {name: f"{field_expr('place')}.{name}" for name in GNSS_FIELDS}
    return [
        f"coalesce({gnss_exprs.get(name) or field_expr(name)}, {default}) AS {name}"
        for name, default in INITIAL_STATE.items()
    ]
