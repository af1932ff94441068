"""Helpers for reading file streams and processing micro-batches with ``foreachBatch``."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.frames import cached
from roadpulse.sources.folders import Folder
from roadpulse.sources.locations import normalize_readings, infer_readings_schema
from roadpulse.sources.tables import MixedLayoutError

BatchHandler = Callable[[DataFrame, int], None]

# In a streaming query this is the micro-batch start time, which is stable across retries.
BATCH_TIMESTAMP_EXPR = "unix_millis(current_timestamp())"

_VERSION_DIR_PATTERN = "/v[0-9]{6}/"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and maximum number of files per micro-batch (0 means no limit).

    ``every`` is a processing-time interval, or ``once`` to process all available data and then
    stop. Files are processed oldest first.
    """

    every: str = "15 seconds"
    max_files: int = 0


DEFAULT_TRIGGER = TriggerConfig()
AVAILABLE_NOW_TRIGGER = TriggerConfig("once")
ZERO_INTERVAL_TRIGGER = TriggerConfig("0 seconds")


def read_stream(
    spark: SparkSession, path: str, schema: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream Parquet files from a directory, recursively.

    Versioned tables are rejected because each version repeats the table's rows, even if the first
    overwrite happens after the query has started. A single version's directory can be read.
    """
    error_message = (
        f"{path} is replaced as a whole, so a stream would see its rows more than once"
    )
    if Folder(spark, path).version():
        raise MixedLayoutError(error_message)
    rate_limit_options = (
        {"maxFilesPerTrigger": trigger.max_files} if trigger.max_files else {}
    )
    stream_df = (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(path)
    )
    if re.search(_VERSION_DIR_PATTERN, f"{path}/"):
        return stream_df
    is_versioned_file = F.col("_metadata.file_path").rlike(_VERSION_DIR_PATTERN)
    return stream_df.filter(F.assert_true(~is_versioned_file, error_message).isNull())


def stream_readings(
    spark: SparkSession, path: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream and normalize readings stored with any schema that the batch jobs support."""
    return normalize_readings(
        read_stream(spark, path, infer_readings_schema(spark, path), trigger)
    )


def run_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each batch's new or updated rows and its id.

    A failed batch is replayed with the same id, so ``handler`` must write through ``BatchTable``
    to be idempotent.
    """
    is_available_now = trigger.every == AVAILABLE_NOW_TRIGGER.every
    trigger_kwargs = (
        {"availableNow": True}
        if is_available_now
        else {"processingTime": trigger.every}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handler)
        .trigger(**trigger_kwargs)
    )
    return writer.option("checkpointLocation", f"{checkpoint_dir}/query").start()


def run_stateful_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a query like ``run_batches``, for a stream that uses the state store.

    State is committed when a batch is fully consumed. That must happen exactly once, whether
    ``handler`` reads the rows several times or skips every write.
    """

    def cache_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                handler(batch_df, batch_id)

    return run_batches(stream_df, cache_and_process, checkpoint_dir, trigger)


def deduplicate_stream(stream_df: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate a stream by ``key``, however far apart the duplicates arrive.

    Streaming deduplication has no map-side combine, so a heavily duplicated row would skew the
    shuffle to one task. Deduplicating within each Arrow batch first prevents that.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.column_names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates(key)
