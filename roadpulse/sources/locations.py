"""I/O for readings and alerts at a Parquet path or a ``db:<table>`` in the configured database."""

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from roadpulse import schemas
from roadpulse.functions.parsing import parse_time
from roadpulse.functions.sql import comma_separated
from roadpulse.sources.database import Database
from roadpulse.sources.folders import Folder
from roadpulse.sources.tables import Table
from roadpulse.sources.workspace import materialize

DATABASE_PREFIX = "db:"

_DEVICE_KEY_COLUMNS = ("device_id", "vehicle_id")
_TIMESTAMP_COLUMNS = ("date_time", "received_at")


def read_readings(spark: SparkSession, location: str) -> DataFrame:
    """Read a readings table and normalize it with :func:`normalize_readings`."""
    if location.startswith(DATABASE_PREFIX):
        raw_df = Database.from_environment(spark).read(
            location.removeprefix(DATABASE_PREFIX), "id"
        )
        # Materialize so that the database is read once and all steps see the same snapshot.
        return materialize(normalize_readings(raw_df))
    return normalize_readings(
        Table(spark, location, infer_readings_schema(spark, location)).read()
    )


def infer_readings_schema(spark: SparkSession, path: str) -> str:
    """Infer the read schema for a Parquet readings table.

    The schema includes both device key columns. Timestamps stored as strings are read as strings.
    """
    try:
        reader = spark.read.option("recursiveFileLookup", True)
        dtypes = dict(reader.parquet(Folder(spark, path).current().path).dtypes)
        _require_device_key(dtypes)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        dtypes = {}
    schema = f"{schemas.READINGS_SCHEMA}, vehicle_id string"
    for name in _TIMESTAMP_COLUMNS:
        if dtypes.get(name) == "string":
            schema = schema.replace(f"{name} timestamp_ntz", f"{name} string")
    return schema


def normalize_readings(raw_df: DataFrame) -> DataFrame:
    """Select and cast columns to match the readings schema. Supports streaming DataFrames.

    The device key may be named ``device_id`` or ``vehicle_id``. Unparseable timestamp strings
    become null, so that cleaning audits the row instead of failing on it.
    """
    dtypes = dict(raw_df.dtypes)
    _require_device_key(dtypes)

    def source_expr(column: StructField) -> str:
        if column.name == "device_id":
            return f"coalesce({comma_separated(key for key in _DEVICE_KEY_COLUMNS if key in dtypes)})"
        if column.name in _TIMESTAMP_COLUMNS and dtypes.get(column.name) == "string":
            return parse_time(column.name)
        return column.name if column.name in dtypes else "NULL"

    target_schema = StructType.fromDDL(schemas.READINGS_SCHEMA)
    return raw_df.selectExpr(
        *(
            f"CAST({source_expr(c)} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in target_schema
        )
    )


def append_alerts(
    alerts: DataFrame, location: str, schema: str = schemas.ALERTS_SCHEMA
) -> None:
    """Append alerts, skipping any that already exist for the same reading and alert type.

    ``schema`` applies only to Parquet. A database table always gets the five standard columns.
    """
    spark = alerts.sparkSession
    if location.startswith(DATABASE_PREFIX):
        database = Database.from_environment(spark)
        table = location.removeprefix(DATABASE_PREFIX)
        database.create(table, schemas.ALERTS_SCHEMA, compared=schemas.ALERT_KEY)
        columns = StructType.fromDDL(schemas.ALERTS_SCHEMA).names
        database.insert_new(alerts.select(*columns), table, schemas.ALERT_KEY)
    else:
        Table(spark, location, schema).append_new(alerts, schemas.ALERT_KEY)


def _require_device_key(columns: Collection[str]) -> None:
    if not any(key in columns for key in _DEVICE_KEY_COLUMNS):
        raise ValueError(
            f"Readings need device_id or vehicle_id, but have only {comma_separated(columns)}"
        )
