"""DataFrame helpers shared by the other operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse.functions.sql import comma_separated, struct
from roadpulse.schemas import POSITION, SENSORS

# Spark config key and default for the approximate maximum rows that a task sorts or aggregates.
MAX_TASK_ROWS = "spark.roadpulse.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 500_000


def with_sql_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def summarize(
    rows: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by ``keys`` and compute aggregations given as SQL expressions."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def unpivot_sensors(
    rows: DataFrame, keep: Sequence[str], /, **columns: str
) -> DataFrame:
    """Unpivot to one row per input row and ``sensor``. In expressions, ``{s}`` is the sensor name."""
    sensor_structs = (
        struct(
            [
                f"'{sensor}' AS sensor",
                *(f"{sql.format(s=sensor)} AS {name}" for name, sql in columns.items()),
            ]
        )
        for sensor in SENSORS
    )
    return rows.selectExpr(*keep, f"inline(array({comma_separated(sensor_structs)}))")


def get_last_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows for each key, ordered by ``order``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``n`` rows from
    each input partition.
    """
    window = f"PARTITION BY {comma_separated(keys)} ORDER BY {comma_separated(f'{c} DESC' for c in order)}"
    return (
        with_sql_columns(rows, _age=f"row_number() OVER ({window})")
        .where(f"_age <= {n}")
        .drop("_age")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(
    rows: DataFrame, keys: Sequence[str], min_partitions: int = 0
) -> DataFrame:
    """Repartition to an explicit count so AQE does not coalesce partitions before expensive work."""
    return rows.repartition(
        max(get_shuffle_partitions(rows.sparkSession), min_partitions), *keys
    )


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks for ``row_count`` rows, or 0 if Spark's default is sufficient.

    Spark caps tasks at the shuffle partition count and coalesces partitions by compressed size,
    down to one per core. Neither limits the number of rows per task.
    """
    required_tasks = -(
        -row_count // int(spark.conf.get(MAX_TASK_ROWS, str(DEFAULT_MAX_TASK_ROWS)))
    )
    cores = spark.sparkContext.defaultParallelism
    return (
        max(required_tasks, cores)
        if required_tasks > min(cores, get_shuffle_partitions(spark))
        else 0
    )


def repartition_for_tasks(
    rows: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Repartition so the next window, aggregation or join on ``keys`` runs in ``num_tasks`` tasks.

    ``num_tasks`` comes from ``compute_task_count``; 0 leaves the partitioning unchanged.
    """
    return rows.repartition(num_tasks, *keys) if num_tasks else rows


def replace_nan_with_null(readings_df: DataFrame) -> DataFrame:
    """Replace NaN coordinates with nulls."""
    return with_sql_columns(
        readings_df, **{field: f"nanvl({field}, NULL)" for field in POSITION}
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
