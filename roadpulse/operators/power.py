"""Detect episodes of low supply voltage."""

from pyspark.sql import DataFrame

from roadpulse.operators.frames import summarize
from roadpulse.operators.series import Series
from roadpulse.schemas import BOOT_KEY, EVENT_ORDER

# A device shuts down once its supply voltage has been low for longer than this.
SHUTDOWN_DELAY_MS = 5000


def detect_power_episodes(
    samples_df: DataFrame, sustain_ms: int = SHUTDOWN_DELAY_MS
) -> DataFrame:
    """Return one row per run of consecutive low-voltage samples within a boot.

    A normal sample ends a run; a gap in the data does not. ``samples_df`` is the output of
    ``decode_supply_voltage``. For a ``sustained`` episode, ``detected_ms`` and ``voltage``
    describe the first low sample more than ``sustain_ms`` after the episode's start.
    """
    boot_series = Series.of(samples_df, BOOT_KEY, EVENT_ORDER)
    # Each run also includes the normal samples that follow it; the first one marks the recovery.
    runs_df = boot_series.runs(
        boot_series.distinct(samples_df),
        ["power_fail"],
        "power_fail AND NOT previous.power_fail",
        start_seq="seq",
        start_ms="uptime_ms",
    )
    is_sustained = f"power_fail AND uptime_ms - start_ms > {sustain_ms}"
    return summarize(
        runs_df.filter("power_fail OR previous.power_fail"),
        [*BOOT_KEY, "start_seq", "start_ms"],
        last_low_ms="max(uptime_ms) FILTER (WHERE power_fail)",
        samples="count_if(power_fail)",
        min_voltage="min(voltage)",
        recovered_ms="min(uptime_ms) FILTER (WHERE NOT power_fail)",
        sustained=f"bool_or({is_sustained})",
        detected_ms=f"min(uptime_ms) FILTER (WHERE {is_sustained})",
        voltage=f"min_by(voltage, struct(uptime_ms, seq)) FILTER (WHERE {is_sustained})",
    )
