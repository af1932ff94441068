"""Streaming jobs over raw device logs and queues.

Log chunks can arrive late, duplicated and out of order, and one late event can change every
subsequent result for its boot. The log streams therefore persist a compact form of each
micro-batch, recompute the affected boots with the batch operators, and upsert the changes.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse import schemas
from roadpulse.operators import snapshots
from roadpulse.operators.decoding import decode_supply_voltage
from roadpulse.operators.frames import with_sql_columns, summarize
from roadpulse.operators.joins import look_up
from roadpulse.operators.payloads import (
    RECORDS_PER_PAYLOAD,
    batch_payloads,
    parse_queue_lines,
)
from roadpulse.operators.power import SHUTDOWN_DELAY_MS, detect_power_episodes
from roadpulse.schemas import BOOT_KEY
from roadpulse.sources.tables import BatchTable
from roadpulse.sources.workspace import materialize
from roadpulse.streaming.runner import (
    BATCH_TIMESTAMP_EXPR,
    DEFAULT_TRIGGER,
    BatchHandler,
    TriggerConfig,
    read_stream,
    run_batches,
    run_stateful_batches,
)

_RECORD_KEY = [*BOOT_KEY, "tick_ms"]
_LOSS_KEY = [*BOOT_KEY, "start_seq"]
_BOOT_KEY_FIELDS = "device_id string, boot_id bigint"
_RECORDS_SCHEMA = f"{_BOOT_KEY_FIELDS}, tick_ms bigint, record string"
_POWER_LOSSES_SCHEMA = f"{_BOOT_KEY_FIELDS}, start_seq bigint, loss struct<start_ms bigint, detected_ms bigint, voltage double>"


def _recompute_updated_boots(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    recompute: BatchHandler,
    checkpoint_dir: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Persist each transformed batch and call ``recompute`` with the affected boots' full history.

    The state store maps each boot to the timestamps of the batches that contain its rows. Only
    those partitions are read, so a late chunk costs no more than an on-time one, regardless of
    the size of the history.
    """
    spark = stream_df.sparkSession
    timestamped_df = with_sql_columns(stream_df, stamp=BATCH_TIMESTAMP_EXPR)
    boot_index_df = summarize(timestamped_df, BOOT_KEY, stamps="collect_set(stamp)")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df.filter("stamps IS NULL")
        boots_df = batch_df.filter("stamps IS NOT NULL")
        transformed_df = transform(events_df.drop("stamp", "stamps"))
        schema = transformed_df.schema.toNullable().toDDL()
        history_path = f"{checkpoint_dir}/history"
        BatchTable(
            spark, f"{history_path}/stamp={events_df.first().stamp}", schema
        ).add(transformed_df, batch_id)
        batch_timestamps = boots_df.selectExpr("explode(stamps)").distinct().collect()
        reader = spark.read.schema(f"{schema}, batch bigint").option(
            "basePath", history_path
        )
        history_df = reader.parquet(
            *(f"{history_path}/stamp={ts}" for (ts,) in batch_timestamps)
        ).drop("stamp")
        recompute(
            look_up(history_df, boots_df.select(*BOOT_KEY), BOOT_KEY, "left_semi"),
            batch_id,
        )

    combined_df = timestamped_df.unionByName(boot_index_df, allowMissingColumns=True)
    return run_stateful_batches(combined_df, process_batch, checkpoint_dir, pace)


def stream_snapshots(
    spark: SparkSession,
    log: str,
    records: str,
    checkpoint_dir: str,
    interval_ms: int = snapshots.SAVE_INTERVAL_MS,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain one record per boot and interval as raw events arrive. See ``current_records``."""
    records_table = BatchTable(spark, records, _RECORDS_SCHEMA)

    def upsert_records(partial_states_df: DataFrame, batch_id: int) -> None:
        bounds_df = summarize(
            partial_states_df,
            BOOT_KEY,
            changed_from=f"min(tick_ms) FILTER (WHERE batch = {batch_id})",
            published_to=f"coalesce(max(last_uptime_ms) FILTER (WHERE batch < {batch_id}), 0)",
        )
        snapshots_df = snapshots.snapshots_from_partial_states(
            snapshots.merge_partial_states(partial_states_df), interval_ms
        )
        updates_df = snapshots_df.join(bounds_df, list(BOOT_KEY)).filter(
            "tick_ms >= changed_from OR tick_ms > published_to"
        )
        # A null record is a tombstone, used when a late voltage sample shows it was never saved.
        encoded_df = with_sql_columns(
            snapshots.encode_records(updates_df), record="IF(power_fail, NULL, record)"
        )
        records_table.upsert(encoded_df, batch_id, _RECORD_KEY)

    stream_df = read_stream(spark, log, schemas.DEVICE_LOG_SCHEMA, pace)
    compute_partial_states = partial(snapshots.tick_digests, interval_ms=interval_ms)
    return _recompute_updated_boots(
        stream_df, compute_partial_states, upsert_records, checkpoint_dir, pace
    )


def current_records(spark: SparkSession, records: str) -> DataFrame:
    """Return the latest records written by ``stream_snapshots``, excluding tombstones."""
    latest_df = BatchTable(spark, records, _RECORDS_SCHEMA).latest(_RECORD_KEY)
    return latest_df.filter("record IS NOT NULL")


def stream_power_loss(
    spark: SparkSession,
    log: str,
    losses_path: str,
    checkpoint_dir: str,
    sustain_ms: int = SHUTDOWN_DELAY_MS,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Emit one event per sustained low-voltage episode. See ``current_power_losses``."""
    losses_table = BatchTable(spark, losses_path, _POWER_LOSSES_SCHEMA)

    def detect_losses(samples_df: DataFrame, output_col: str) -> DataFrame:
        sustained_df = detect_power_episodes(
            samples_df.drop("batch"), sustain_ms
        ).filter("sustained")
        return sustained_df.selectExpr(
            *_LOSS_KEY, f"struct(start_ms, detected_ms, voltage) AS {output_col}"
        )

    def upsert_losses(samples_df: DataFrame, batch_id: int) -> None:
        previous_df = detect_losses(samples_df.filter(f"batch < {batch_id}"), "raised")
        # A late sample can shift or invalidate a loss; a null tombstone then retracts the old event.
        joined_df = detect_losses(samples_df, "loss").join(
            previous_df, _LOSS_KEY, "full"
        )
        losses_table.upsert(
            joined_df.filter("NOT loss <=> raised"), batch_id, _LOSS_KEY
        )

    stream_df = decode_supply_voltage(
        read_stream(spark, log, schemas.DEVICE_LOG_SCHEMA, pace)
    )
    return _recompute_updated_boots(
        stream_df, lambda df: df, upsert_losses, checkpoint_dir, pace
    )


def current_power_losses(spark: SparkSession, losses_path: str) -> DataFrame:
    """Return the events emitted by ``stream_power_loss``, excluding retracted ones."""
    latest_df = BatchTable(spark, losses_path, _POWER_LOSSES_SCHEMA).latest(_LOSS_KEY)
    return latest_df.filter("loss IS NOT NULL").select(*BOOT_KEY, "start_seq", "loss.*")


def stream_payloads(
    spark: SparkSession,
    queue: str,
    outbox: str,
    checkpoint_dir: str,
    batch_size: int = RECORDS_PER_PAYLOAD,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    send: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Group newly queued records into payloads and write them to the outbox.

    If given, ``send`` is called with each batch's payloads before they are written. If it fails,
    the query stops with the records still pending and retries them on restart.
    """
    outbox_table = BatchTable(spark, outbox, schemas.OUTBOX_SCHEMA)

    def deliver_batch(records: DataFrame, batch_id: int) -> None:
        if outbox_table.has(batch_id):
            return
        payloads_df = batch_payloads(records, ["line_id"], batch_size)
        if send:
            payloads_df = materialize(payloads_df)
            send(payloads_df)
        outbox_table.add(payloads_df, batch_id)

    pending_df = parse_queue_lines(
        read_stream(spark, queue, schemas.QUEUE_LINES_SCHEMA, pace)
    )
    return run_batches(pending_df, deliver_batch, checkpoint_dir, pace)
