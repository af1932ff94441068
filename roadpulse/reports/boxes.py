"""Health reports for the telematics devices, built from their raw logs and upload queues."""

from pyspark.sql import DataFrame

from roadpulse.functions import signals
from roadpulse.functions.sql import comma_separated, all_not_null, struct
from roadpulse.operators.decoding import (
    decode_obd,
    parse_gnss,
    extract_state_changes,
    decode_supply_voltage,
)
from roadpulse.operators.frames import with_sql_columns, summarize
from roadpulse.operators.payloads import (
    PAYLOAD_ERROR_RECORD_NO,
    parse_queue_lines,
    unpack_messages,
)
from roadpulse.operators.power import detect_power_episodes
from roadpulse.operators.series import Series
from roadpulse.operators.snapshots import build_periodic_snapshots, sampling_tick_expr
from roadpulse.schemas import BOOT_KEY, EVENT_KEY, EVENT_ORDER, POSITION, SENSORS


def gnss_outages(device_log: DataFrame) -> DataFrame:
    """Return one row per run of consecutive GNSS reports without a fix.

    During an outage, records have no timestamp and repeat the last known position, which is
    included in the output. ``cold_start`` marks outages with no earlier fix in the same boot.
    """
    boot_series = Series.of(device_log, BOOT_KEY, EVENT_ORDER)
    # Each run also includes the fixes that follow it, the first of which ends the outage.
    runs = boot_series.runs(
        boot_series.distinct(parse_gnss(device_log)),
        ["fix", *POSITION],
        "previous.fix AND NOT fix",
        opening="struct(seq, uptime_ms, previous AS last_fix)",
    )
    outages = summarize(
        runs.filter("NOT fix OR NOT previous.fix"),
        [*BOOT_KEY, "opening"],
        reports="count_if(NOT fix)",
        regained_ms="min(uptime_ms) FILTER (WHERE fix)",
    )
    return outages.selectExpr(
        *BOOT_KEY,
        "opening.seq AS start_seq",
        "opening.uptime_ms AS start_ms",
        "reports",
        "regained_ms",
        "opening.last_fix IS NULL AS cold_start",
        *(f"opening.last_fix.{field} AS last_{field}" for field in POSITION),
    )


def boot_health(device_log: DataFrame) -> DataFrame:
    """Summarize each boot's log volume, time to sensor readiness and first fix, and low-power counts."""
    state_changes = extract_state_changes(device_log).select(
        *EVENT_KEY, *SENSORS, "fix"
    )
    event_stats = summarize(
        summarize(state_changes, state_changes.columns, copies="count(*)"),
        BOOT_KEY,
        events="count(*)",
        repeated_rows="sum(copies - 1)",
        last_uptime_ms="max(uptime_ms)",
        decoded_frames=f"count(coalesce({comma_separated(SENSORS)}))",
        first_fix_ms="min(uptime_ms) FILTER (WHERE fix)",
        **{
            f"first_{s}": f"min(uptime_ms) FILTER (WHERE {s} IS NOT NULL)"
            for s in SENSORS
        },
    )
    tick_counts = summarize(
        build_periodic_snapshots(device_log),
        BOOT_KEY,
        ticks="count(*)",
        low_power_ticks="count_if(power_fail)",
    )
    episode_counts = summarize(
        detect_power_episodes(decode_supply_voltage(device_log)),
        BOOT_KEY,
        sustained_episodes="count_if(sustained)",
    )
    first_seen_cols = [f"first_{sensor}" for sensor in SENSORS]
    return (
        event_stats.join(tick_counts, list(BOOT_KEY), "left")
        .join(episode_counts, list(BOOT_KEY), "left")
        .selectExpr(
            *BOOT_KEY,
            "events",
            "repeated_rows",
            "last_uptime_ms",
            "decoded_frames",
            f"IF({all_not_null(first_seen_cols)}, greatest({comma_separated(first_seen_cols)}), NULL) AS sensors_ready_ms",
            "first_fix_ms",
            "coalesce(ticks, 0) AS ticks",
            "coalesce(low_power_ticks, 0) AS low_power_ticks",
            "coalesce(sustained_episodes, 0) AS sustained_episodes",
        )
    )


def can_frame_census(device_log: DataFrame) -> DataFrame:
    """Count total and decoded CAN frames by CAN id, mode byte and code byte."""
    frames = with_sql_columns(
        device_log.filter("kind = 'can'"), sensor=signals.frame_sensor()
    ).selectExpr(
        *BOOT_KEY,
        "seq",
        "can_id",
        f"{signals.frame_byte(1)} AS mode_byte",
        f"{signals.frame_byte(2)} AS code_byte",
        f"{signals.frame_value('sensor')} IS NOT NULL AS decoded",
    )
    return summarize(
        frames.distinct(),
        ["can_id", "mode_byte", "code_byte"],
        frames="count(*)",
        devices="count(DISTINCT device_id)",
        decoded_frames="count_if(decoded)",
    )


def minute_sensor_extremes(device_log: DataFrame) -> DataFrame:
    """Return the per-minute min, max and mean of full-rate sensor values, plus the sampled value."""
    frames = with_sql_columns(
        decode_obd(device_log).distinct(), tick_ms=sampling_tick_expr()
    )
    return summarize(
        frames,
        [*BOOT_KEY, "tick_ms", "sensor"],
        frames="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
        sampled_value=f"max_by(value, {struct(EVENT_ORDER)})",
    )


def reconcile_uploads(queue_lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile queued and delivered records per device, counting lost and surplus records."""
    queued = parse_queue_lines(queue_lines).selectExpr(
        "device_id", "record", "true AS is_queued"
    )
    delivered = (
        unpack_messages(messages.filter("device_id IS NOT NULL"))
        .filter(f"record_no <> {PAYLOAD_ERROR_RECORD_NO}")
        .selectExpr("device_id", "record", "false AS is_queued")
    )
    record_counts = summarize(
        queued.unionByName(delivered),
        ["device_id", "record"],
        queued="count_if(is_queued)",
        delivered="count_if(NOT is_queued)",
    )
    device_totals = summarize(
        record_counts,
        ["device_id"],
        queued="sum(queued)",
        delivered="sum(delivered)",
        matched_records="sum(least(queued, delivered))",
    )
    return with_sql_columns(
        device_totals,
        lost="queued - matched_records",
        surplus="delivered - matched_records",
    )
