"""Access to the fleet tables stored under their standard names in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.sources.locations import read_readings
from roadpulse.sources.tables import Table

TABLE_SCHEMAS = {
    "device_log": schemas.DEVICE_LOG_SCHEMA,
    "queue_lines": schemas.QUEUE_LINES_SCHEMA,
    "uplink_messages": schemas.MESSAGES_SCHEMA,
    "vehicle_telemetry": schemas.READINGS_SCHEMA,
    "telemetry_dump": schemas.DUMP_LINES_SCHEMA,
    "vehicle_telemetry_invalid": schemas.AUDIT_SCHEMA,
    "vehicle_alerts": schemas.ALERTS_SCHEMA,
    "model_trees": schemas.TREES_SCHEMA,
    "model_thresholds": schemas.THRESHOLDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a fleet table with its declared schema."""
    if TABLE_SCHEMAS[name] == schemas.READINGS_SCHEMA:
        return read_readings(spark, table_path(data_dir, name))
    return Table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name]).read()


def copy_table(spark: SparkSession, data_dir: str, name: str, target_dir: str) -> str:
    """Copy a table for a job that modifies it in place, and return the copy's path."""
    path = table_path(target_dir, name)
    Table(spark, path, TABLE_SCHEMAS[name]).append(read_table(spark, data_dir, name))
    return path
