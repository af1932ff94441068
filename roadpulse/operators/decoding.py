"""Decode raw log events into typed values.

These are only projections and filters, so they work on streams and do not deduplicate log rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadpulse.functions import signals
from roadpulse.functions.sql import struct
from roadpulse.operators.frames import with_sql_columns
from roadpulse.schemas import EVENT_KEY, POSITION, SENSORS

# Fields set by a GNSS report with a fix, all kept as the modem's raw strings.
GNSS_FIELDS = ("gps_time", *POSITION)
_GNSS_FIELD_EXPRS = [
    f"{signals.report_field('fields', name)} AS {name}" for name in GNSS_FIELDS
]


def decode_obd(log_df: DataFrame) -> DataFrame:
    """Decode engine frames into ``sensor`` and ``value``, dropping undecodable frames."""
    frames_df = with_sql_columns(
        log_df.filter(signals.IS_ENGINE_FRAME), sensor=signals.frame_sensor()
    )
    decoded_df = frames_df.selectExpr(
        *EVENT_KEY, "sensor", f"{signals.frame_value('sensor')} AS value"
    )
    return decoded_df.filter("value IS NOT NULL")


def parse_gnss(log_df: DataFrame) -> DataFrame:
    """Parse the modem's position reports into ``fix`` plus time and coordinate strings."""
    reports_df = with_sql_columns(
        log_df.filter("kind = 'gnss'"), fields=signals.report_fields()
    )
    return reports_df.filter("fields IS NOT NULL").selectExpr(
        *EVENT_KEY, f"{signals.report_has_fix('fields')} AS fix", *_GNSS_FIELD_EXPRS
    )


def decode_supply_voltage(log_df: DataFrame) -> DataFrame:
    """Decode voltage samples into ``voltage`` and a ``power_fail`` flag."""
    return log_df.filter(signals.IS_POWER_SAMPLE).selectExpr(
        *EVENT_KEY,
        f"{signals.SUPPLY_VOLTAGE} AS voltage",
        f"{signals.IS_POWER_LOW} AS power_fail",
    )


def extract_state_changes(
    log_df: DataFrame, keep_cols: Sequence[str] = EVENT_KEY
) -> DataFrame:
    """Return every event with the device state columns it updates, and null in the others.

    The state columns are the sensors, ``fix``, ``place`` and ``power_fail``. Every position report
    sets ``fix``, but only one with a fix sets ``place``.
    """
    has_fix = signals.report_has_fix("fields")
    events_df = with_sql_columns(
        log_df, sensor=signals.frame_sensor(), fields=signals.report_fields()
    )
    return with_sql_columns(events_df, value=signals.frame_value("sensor")).selectExpr(
        *keep_cols,
        *(f"IF(sensor = '{sensor}', value, NULL) AS {sensor}" for sensor in SENSORS),
        f"IF(fields IS NULL, NULL, {has_fix}) AS fix",
        f"IF({has_fix}, {struct(_GNSS_FIELD_EXPRS)}, NULL) AS place",
        f"IF({signals.IS_POWER_SAMPLE}, {signals.IS_POWER_LOW}, NULL) AS power_fail",
    )
