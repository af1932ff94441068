"""Streaming jobs that ingest, clean and aggregate readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse import schemas
from roadpulse.functions.rules import (
    DEFAULT_LIMITS,
    IS_ACCEPTED,
    SensorLimits,
    is_valid_reading,
)
from roadpulse.operators import cleaning
from roadpulse.operators.frames import cached, with_sql_columns, summarize
from roadpulse.operators.numbering import with_row_numbers
from roadpulse.operators.payloads import (
    unpack_distinct_messages,
    get_unparseable_uploads,
    parse_uploaded_readings,
)
from roadpulse.reports.activity import hourly_sensors
from roadpulse.schemas import POSITION, READING_FIELDS, SENSORS, UPLOAD_KEY
from roadpulse.sources.tables import BatchTable
from roadpulse.sources.workspace import materialize
from roadpulse.streaming.runner import (
    BATCH_TIMESTAMP_EXPR,
    DEFAULT_TRIGGER,
    TriggerConfig,
    deduplicate_stream,
    read_stream,
    run_stateful_batches,
    stream_readings,
)

_DEVICE_HOUR_KEY = ("device_id", "hour_start")
_HOURLY_STATS_SCHEMA = (
    "device_id string, hour_start timestamp_ntz, readings bigint, "
    + ", ".join(f"mean_{sensor} double, max_{sensor} int" for sensor in SENSORS)
)

# Each batch reserves an id range of this size. A reading's id is the range start plus its row number.
_IDS_PER_BATCH = 2**38


def stream_ingest(
    spark: SparkSession,
    messages: str,
    readings: str,
    audit: str,
    quarantine: str,
    checkpoint_dir: str,
    limits: SensorLimits = DEFAULT_LIMITS,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Parse and validate incoming uploads, deduplicating by message id.

    The state store tracks the batch in which each message id was first seen, but not its payload.
    """
    readings_table = BatchTable(spark, readings, schemas.INGESTED_READINGS_SCHEMA)
    audit_table = BatchTable(spark, audit, schemas.INGESTED_AUDIT_SCHEMA)
    quarantine_table = BatchTable(spark, quarantine, schemas.MALFORMED_UPLOADS_SCHEMA)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages_df = batch_df.filter("is_new IS NULL").drop("is_new").distinct()
        new_messages_df = messages_df.join(
            batch_df.filter("is_new"), "message_id", "left_semi"
        )
        unpacked_df = materialize(unpack_distinct_messages(new_messages_df))
        quarantine_table.add(get_unparseable_uploads(unpacked_df), batch_id)
        numbered_df, _ = with_row_numbers(
            parse_uploaded_readings(unpacked_df), UPLOAD_KEY
        )
        validated_df = with_sql_columns(
            cleaning.validate(numbered_df, limits),
            id=f"{batch_id * _IDS_PER_BATCH}L + row_no",
            is_valid=IS_ACCEPTED,
        )
        audit_table.add(cleaning.build_audit_rows(validated_df), batch_id)
        readings_table.add(validated_df.filter(IS_ACCEPTED), batch_id)

    stream_df = read_stream(spark, messages, schemas.MESSAGES_SCHEMA, pace)
    timestamped_df = with_sql_columns(stream_df, stamp=BATCH_TIMESTAMP_EXPR)
    seen_ids_df = summarize(
        timestamped_df, ["message_id"], is_new="min(stamp) = max(stamp)"
    )
    combined_df = stream_df.unionByName(seen_ids_df, allowMissingColumns=True)
    return run_stateful_batches(combined_df, ingest_batch, checkpoint_dir, pace)


def stream_clean(
    spark: SparkSession,
    readings: str,
    clean: str,
    audit: str,
    checkpoint_dir: str,
    limits: SensorLimits = DEFAULT_LIMITS,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Validate and deduplicate each reading once, assuming readings are inserted in id order.

    The state store holds the first id of every valid reading and emits only the entries that
    match the current batch, so the clean table is never scanned.
    """
    clean_table = BatchTable(spark, clean, schemas.READINGS_SCHEMA)
    audit_table = BatchTable(spark, audit, schemas.LINKED_AUDIT_SCHEMA)

    def clean_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            cleaning.validate_and_flag_duplicates(batch_df, limits).filter("arrived")
        ) as validated_df:
            audit_table.add(
                cleaning.build_audit_rows(cleaning.with_duplicate_links(validated_df)),
                batch_id,
            )
            clean_table.add(validated_df.filter(IS_ACCEPTED), batch_id)

    stream_df = stream_readings(spark, readings, pace)
    combined_df = with_sql_columns(stream_df, arrived="true").unionByName(
        cleaning.get_clean_readings(stream_df, limits), allowMissingColumns=True
    )
    return run_stateful_batches(combined_df, clean_batch, checkpoint_dir, pace)


def stream_hourly(
    spark: SparkSession,
    readings: str,
    hours: str,
    checkpoint_dir: str,
    limits: SensorLimits = DEFAULT_LIMITS,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain hourly sensor aggregates of valid, deduplicated readings. See ``current_hours``."""
    valid_df = stream_readings(spark, readings, pace).filter(is_valid_reading(limits))
    # The state store compares keys by their bytes. Adding zero normalizes -0.0 to 0.0.
    normalized_df = with_sql_columns(
        valid_df.select(*READING_FIELDS), **{c: f"{c} + 0D" for c in POSITION}
    )
    hourly_df = hourly_sensors(deduplicate_stream(normalized_df, normalized_df.columns))
    upsert_batch = partial(
        BatchTable(spark, hours, _HOURLY_STATS_SCHEMA).upsert, key=_DEVICE_HOUR_KEY
    )
    return run_stateful_batches(hourly_df, upsert_batch, checkpoint_dir, pace)


def current_hours(spark: SparkSession, hours: str) -> DataFrame:
    """Return the latest hourly aggregates written by ``stream_hourly``."""
    return BatchTable(spark, hours, _HOURLY_STATS_SCHEMA).latest(_DEVICE_HOUR_KEY)
