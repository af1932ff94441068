"""Jobs that reproduce on-device processing for a whole fleet from raw logs and queued lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.functions.rules import (
    DEFAULT_LIMITS,
    IS_ACCEPTED,
    IS_REJECTED,
    SensorLimits,
)
from roadpulse.operators.cleaning import validate_and_flag_duplicates
from roadpulse.operators.frames import with_sql_columns, summarize
from roadpulse.operators.joins import look_up
from roadpulse.operators.payloads import (
    RECORDS_PER_PAYLOAD,
    batch_payloads,
    decode_records,
    parse_queue_lines,
)
from roadpulse.operators.snapshots import SAVE_INTERVAL_MS, queue_records
from roadpulse.sources.tables import BatchTable, Table
from roadpulse.sources.text import write_record_lines
from roadpulse.sources.workspace import materialize

# A device's queue persists across boots.
_QUEUE_ORDER = ("boot_id", "tick_ms")


def collect_payloads(
    spark: SparkSession,
    log: str,
    records: str,
    payloads: str,
    interval_ms: int = SAVE_INTERVAL_MS,
    batch_size: int = RECORDS_PER_PAYLOAD,
    folder_per_device: bool = False,
) -> None:
    """Convert raw device logs into record lines and upload payloads.

    Both outputs are rebuilt from the full log and published as new versions.
    """
    events = Table(spark, log, schemas.DEVICE_LOG_SCHEMA).read()
    queued_records = materialize(
        queue_records(events, interval_ms).select("device_id", *_QUEUE_ORDER, "record")
    )
    write_record_lines(queued_records, _QUEUE_ORDER, records, folder_per_device)
    batched_payloads = batch_payloads(queued_records, _QUEUE_ORDER, batch_size)
    Table(spark, payloads, schemas.PAYLOADS_SCHEMA).replace(batched_payloads)


def drain_queue(
    spark: SparkSession,
    queue: str,
    outbox: str,
    batch_size: int = RECORDS_PER_PAYLOAD,
    send: Callable[[DataFrame], None] | None = None,
) -> None:
    """Deliver pending queue lines as payloads, oldest first.

    A line is pending until it is written to the outbox. ``send``, if given, is called with the
    payloads before that write, e.g. to publish them to a broker. If it fails, all lines stay pending.
    """
    outbox_table = BatchTable(spark, outbox, schemas.OUTBOX_SCHEMA)
    existing_batches = outbox_table.batches()
    pending_lines = parse_queue_lines(
        Table(spark, queue, schemas.QUEUE_LINES_SCHEMA).read()
    )
    if existing_batches:
        sent_lines = outbox_table.read().selectExpr(
            "explode(contents.line_id) AS line_id"
        )
        pending_lines = materialize(
            pending_lines.join(sent_lines, "line_id", "left_anti")
        )
    if pending_lines.isEmpty():
        return

    payloads = batch_payloads(pending_lines, ["line_id"], batch_size)
    if existing_batches:
        sent_counts = materialize(
            summarize(outbox_table.read(), ["device_id"], sent="count(*)")
        )
        with_offsets = look_up(payloads, sent_counts, ["device_id"], "left")
        payloads = with_sql_columns(
            with_offsets, batch_no="batch_no + coalesce(sent, 0)"
        ).drop("sent")
    if send:
        payloads = materialize(payloads)
        send(payloads)
    outbox_table.add(payloads, max(existing_batches, default=-1) + 1)


def rebuild_readings(
    spark: SparkSession,
    log: str,
    clean: str,
    audit: str,
    limits: SensorLimits = DEFAULT_LIMITS,
) -> None:
    """Rebuild validated readings directly from raw logs to recover from lost uploads."""
    records = queue_records(Table(spark, log, schemas.DEVICE_LOG_SCHEMA).read())
    readings = decode_records(records).select(*_QUEUE_ORDER, *schemas.READING_FIELDS)
    validated = materialize(
        validate_and_flag_duplicates(materialize(readings), limits, _QUEUE_ORDER)
    )
    rejected = with_sql_columns(
        validated.filter(IS_REJECTED), removed_at="localtimestamp()"
    )
    Table(spark, audit, schemas.LOGGED_AUDIT_SCHEMA).replace(rejected)
    Table(spark, clean, schemas.LOGGED_READINGS_SCHEMA).replace(
        validated.filter(IS_ACCEPTED)
    )
