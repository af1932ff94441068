"""Jobs that ingest uploads and CSV exports into the readings table."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.functions.rules import (
    DEFAULT_LIMITS,
    IS_ACCEPTED,
    SensorLimits,
    is_valid_reading,
)
from roadpulse.operators.cleaning import build_audit_rows
from roadpulse.operators.dumps import parse_dump
from roadpulse.operators.frames import with_sql_columns
from roadpulse.operators.merging import classify_uploads, upsert_readings
from roadpulse.operators.numbering import with_increasing_ids
from roadpulse.operators.payloads import (
    unpack_distinct_messages,
    get_unparseable_uploads,
    parse_uploaded_readings,
)
from roadpulse.schemas import UPLOAD_KEY
from roadpulse.sources.locations import read_readings
from roadpulse.sources.tables import Table
from roadpulse.sources.text import read_dump_lines
from roadpulse.sources.workspace import materialize


class TimestampParseError(ValueError):
    """Raised when a strict import encounters an unparseable timestamp."""


def ingest_messages(
    spark: SparkSession, messages: str, readings: str, quarantine: str
) -> None:
    """Unpack uploaded payloads, append their readings and quarantine unparseable records.

    New ids increase by message, then by record position within it. Every reading is stored;
    is_valid indicates whether it is complete and within the default limits. A ledger of processed
    messages prevents readings later removed by cleaning from being ingested again.
    """
    append_messages(get_new_messages(spark, messages, readings), readings, quarantine)


def get_message_ledger(spark: SparkSession, readings: str) -> Table:
    """Return a readings table's ledger of ingested messages and their assigned record ids."""
    return Table(spark, f"{readings}/_ledger/messages", schemas.MESSAGE_LEDGER_SCHEMA)


def get_new_messages(spark: SparkSession, messages: str, readings: str) -> DataFrame:
    """Return the distinct messages not yet ingested into the readings table."""
    ledger = get_message_ledger(spark, readings)
    return ledger.without_stored(
        _read_distinct_messages(spark, messages), ["message_id"]
    )


def append_messages(new_messages: DataFrame, readings: str, quarantine: str) -> None:
    """Ingest a batch of messages from :func:`get_new_messages` and record them in the ledger."""
    spark = new_messages.sparkSession
    records = _unpack_and_quarantine(new_messages, quarantine)
    readings_table = Table(spark, readings, schemas.INGESTED_READINGS_SCHEMA)
    # Id assignment scans its input twice, so run the expensive parsing after it.
    uploads = parse_uploaded_readings(_assign_new_record_ids(readings_table, records))
    readings_table.append(
        with_sql_columns(uploads, is_valid=is_valid_reading(DEFAULT_LIMITS))
    )
    assigned_ids = readings_table.read().select(*UPLOAD_KEY, "id")
    ledger_entries = (
        new_messages.select("message_id")
        .distinct()
        .join(assigned_ids, "message_id", "left")
    )
    get_message_ledger(spark, readings).append(ledger_entries)


def merge_messages(
    spark: SparkSession,
    messages: str,
    readings: str,
    audit: str,
    quarantine: str,
    limits: SensorLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Insert valid uploaded readings that are not already in the table.

    Invalid readings go to the audit table with a null original_id, since they were never assigned
    an id. Returns every uploaded reading with its outcome.
    """
    readings_table = Table(spark, readings, schemas.READINGS_SCHEMA)
    records = _unpack_and_quarantine(
        _read_distinct_messages(spark, messages), quarantine
    )
    uploads = materialize(parse_uploaded_readings(records))
    outcomes = materialize(
        classify_uploads(uploads, read_readings(spark, readings), limits)
    )

    invalid = with_sql_columns(
        outcomes.filter("outcome = 'invalid'"), id="bigint(NULL)"
    )
    audit_table = Table(spark, audit, schemas.INGESTED_AUDIT_SCHEMA)
    audit_table.append(_assign_new_record_ids(audit_table, build_audit_rows(invalid)))
    accepted = with_sql_columns(outcomes.filter(IS_ACCEPTED), is_valid="true")
    readings_table.append(
        with_increasing_ids(accepted, "id", UPLOAD_KEY, readings_table.last_id())
    )
    return outcomes


def import_dump(
    spark: SparkSession,
    dump: str,
    readings: str,
    quarantine: str,
    layout: str = "csv",
    strict: bool = False,
) -> None:
    """Load CSV exports into a typed table and quarantine malformed lines.

    Unparseable values become null. In strict mode, an unparseable date_time instead raises an
    error before anything is written.
    """
    parsed = materialize(parse_dump(read_dump_lines(spark, dump, layout)))
    if strict and (
        bad_row := parsed.filter("bad_date_time").orderBy("line_id").first()
    ):
        raise TimestampParseError(
            f"Reading {bad_row.id} in {bad_row.file_name} has an unreadable date_time"
        )
    Table(spark, quarantine, schemas.DUMP_LINES_SCHEMA).replace(
        parsed.filter("malformed")
    )
    Table(spark, readings, schemas.DUMP_READINGS_SCHEMA).replace(
        parsed.filter("NOT malformed")
    )


def upsert_dump(
    spark: SparkSession, dump: str, readings: str, quarantine: str, layout: str = "csv"
) -> DataFrame:
    """Upsert exported corrections and new readings into the readings table by id.

    Returns the merged table with the action taken on each row.
    """
    parsed = materialize(parse_dump(read_dump_lines(spark, dump, layout)))
    Table(spark, quarantine, schemas.DUMP_LINES_SCHEMA).replace(
        parsed.filter("malformed")
    )
    merged = materialize(
        upsert_readings(read_readings(spark, readings), parsed.filter("NOT malformed"))
    )
    Table(spark, readings, schemas.READINGS_SCHEMA).replace(merged)
    return merged


def _read_distinct_messages(spark: SparkSession, path: str) -> DataFrame:
    return Table(spark, path, schemas.MESSAGES_SCHEMA).read().distinct()


def _unpack_and_quarantine(messages: DataFrame, quarantine: str) -> DataFrame:
    """Unpack messages and return all their records, copying unparseable ones to quarantine."""
    records = materialize(unpack_distinct_messages(messages))
    quarantine_table = Table(
        messages.sparkSession, quarantine, schemas.MALFORMED_UPLOADS_SCHEMA
    )
    quarantine_table.append_new(get_unparseable_uploads(records), UPLOAD_KEY)
    return records


def _assign_new_record_ids(table: Table, records: DataFrame) -> DataFrame:
    """Return the uploaded records not yet in the table, each with a previously unused id."""
    new_records = table.without_stored(records, UPLOAD_KEY)
    return with_increasing_ids(new_records, "id", UPLOAD_KEY, table.last_id())
