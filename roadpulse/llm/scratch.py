"""Intermediate tables on shared storage, which truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.folders import Folder
from roadpulse.sources.workspace import new_folder, get_checkpoint_dir

# Session config key for the lookup table broadcast threshold, and its default.
MAX_BROADCAST_BYTES = "spark.roadpulse.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be several megabytes, so the writer checks its buffer size after every row.
_WRITER_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are retained for later reads."""
    return _write_and_read_parquet(df, new_folder(df.sparkSession, label))


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """Write ``df`` to Parquet and read it back. The files are deleted when the context exits."""
    spark = df.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).staging() as folder:
        yield _write_and_read_parquet(df, folder.path)


def broadcast_if_small(lookup: DataFrame, row_size_expr: str) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits within the broadcast threshold.

    Its size in bytes is the sum of the SQL expression ``row_size_expr``. Larger tables use a
    shuffle join, where adaptive query execution handles skewed keys.
    """
    threshold = lookup.sparkSession.conf.get(
        MAX_BROADCAST_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES)
    )
    size_bytes = lookup.agg(F.sum(F.expr(row_size_expr))).first()[0] or 0
    return F.broadcast(lookup) if size_bytes <= int(threshold) else lookup


def _write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with _eager_shuffle_cleanup(spark):
        df.write.options(**_WRITER_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files right after a write instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
