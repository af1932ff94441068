"""Export sorted readings for tools that read them sequentially."""

from pyspark.sql import SparkSession

from roadpulse import schemas
from roadpulse.operators.features import TIME_ORDER
from roadpulse.operators.frames import with_sql_columns
from roadpulse.operators.numbering import with_row_numbers
from roadpulse.operators.series import Series
from roadpulse.sources.locations import read_readings
from roadpulse.sources.tables import Table

EXPORT_SCHEMA = f"{schemas.READINGS_SCHEMA}, row_no bigint, series_no bigint"


def export_series(spark: SparkSession, readings: str, export: str) -> None:
    """Export all readings sorted by device, time and id, with nulls last.

    Reading the files in name order preserves this sort order. row_no is the global row number and
    series_no is the row number within a device.
    """
    readings_df = with_sql_columns(
        read_readings(spark, readings), untimed="date_time IS NULL"
    )
    numbered_df = Series.of(
        readings_df, ["device_id"], ["untimed", *TIME_ORDER]
    ).numbered(readings_df, "series_no")
    sorted_df, _ = with_row_numbers(numbered_df, ["device_id", *TIME_ORDER])
    Table(spark, export, EXPORT_SCHEMA).replace(sorted_df)
