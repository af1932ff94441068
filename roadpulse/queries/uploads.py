"""Queries on uploaded messages and CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.functions.clock import week_start
from roadpulse.operators.cleaning import union_clean_and_audit
from roadpulse.operators.features import READING_KEY
from roadpulse.operators.frames import with_sql_columns
from roadpulse.operators.payloads import unpack_messages, get_unparseable_uploads
from roadpulse.plans import chains, ingesting
from roadpulse.reports import boxes
from roadpulse.schemas import READING_COLUMNS, READING_VALUES, UPLOAD_KEY
from roadpulse.sources.fleet import copy_table, read_table, table_path
from roadpulse.sources.tables import Table
from roadpulse.sources.text import write_listing
from roadpulse.sources.workspace import new_folder

_MESSAGES = "uplink_messages"
_DUMP = "telemetry_dump"


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads, and return the readings that were stored."""
    out_dir = new_folder(spark, "ingest")
    readings_table = Table(
        spark, f"{out_dir}/readings", schemas.INGESTED_READINGS_SCHEMA
    )
    messages_path = table_path(data_dir, _MESSAGES)
    ingesting.ingest_messages(
        spark, messages_path, readings_table.path, f"{out_dir}/quarantine"
    )
    return readings_table.read().select(*UPLOAD_KEY, *READING_VALUES)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads and records that ingestion cannot parse."""
    return get_unparseable_uploads(
        unpack_messages(read_table(spark, data_dir, _MESSAGES))
    )


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the records each device queued with those the broker received from it."""
    queue_lines = read_table(spark, data_dir, "queue_lines")
    return boxes.reconcile_uploads(queue_lines, read_table(spark, data_dir, _MESSAGES))


def merge_ingested_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploads into a copy of the readings table, and return each record's outcome."""
    out_dir = new_folder(spark, "merge")
    readings_path = copy_table(spark, data_dir, "vehicle_telemetry", out_dir)
    outcomes = ingesting.merge_messages(
        spark,
        table_path(data_dir, _MESSAGES),
        readings_path,
        f"{out_dir}/audit",
        f"{out_dir}/quarantine",
    )
    return outcomes.select(
        *UPLOAD_KEY, "device_id", "date_time", "outcome", "stored_id"
    )


def messages_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, clean and score the uploads, and return each alert with its source record."""
    out_dir = new_folder(spark, "uploads-to-alerts")
    chains.messages_to_alerts(spark, table_path(data_dir, _MESSAGES), data_dir, out_dir)
    alerts = Table(spark, f"{out_dir}/alerts", schemas.ALERTS_SCHEMA).read()
    readings = Table(
        spark, f"{out_dir}/readings", schemas.INGESTED_READINGS_SCHEMA
    ).read()
    source_records = readings.selectExpr("id AS telemetry_id", *UPLOAD_KEY, "date_time")
    return alerts.join(source_records, "telemetry_id").select(
        "device_id",
        *UPLOAD_KEY,
        "date_time",
        "alert_type",
        "alert_message",
        "anomaly_score",
    )


def ingest_clean_score_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly cycles on copies of the tables, and return each uploaded record's outcome."""
    out_dir = new_folder(spark, "cycles")
    table_names = ("vehicle_telemetry", "vehicle_telemetry_invalid", "vehicle_alerts")
    readings_path, audit_path, alerts_path = (
        copy_table(spark, data_dir, name, out_dir) for name in table_names
    )
    messages_path = table_path(data_dir, _MESSAGES)
    quarantine_path = f"{out_dir}/quarantine"
    chains.run_weekly_cycles(
        spark,
        messages_path,
        readings_path,
        audit_path,
        alerts_path,
        quarantine_path,
        data_dir,
    )

    validated = union_clean_and_audit(
        *(read_table(spark, out_dir, name) for name in table_names[:2])
    )
    alerts = Table(spark, alerts_path, schemas.CYCLE_ALERTS_SCHEMA).read()
    scores = alerts.selectExpr(
        "telemetry_id AS id", "cycle_week AS alert_week", "anomaly_score"
    )
    uploads = (
        ingesting.get_message_ledger(spark, readings_path).read().join(validated, "id")
    )
    return uploads.join(scores, "id", "left").selectExpr(
        *UPLOAD_KEY,
        *READING_KEY,
        f"{week_start('received_at')} AS cycle_week",
        "invalid_reason",
        "alert_week",
        "anomaly_score",
    )


def import_telemetry_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the export lines from text files, and return both parsed and quarantined rows."""
    out_dir = new_folder(spark, "import")
    readings_table = Table(spark, f"{out_dir}/readings", schemas.DUMP_READINGS_SCHEMA)
    quarantine_table = Table(spark, f"{out_dir}/quarantine", schemas.DUMP_LINES_SCHEMA)
    write_listing(read_table(spark, data_dir, _DUMP), f"{out_dir}/text")
    ingesting.import_dump(
        spark,
        f"{out_dir}/text",
        readings_table.path,
        quarantine_table.path,
        layout="listing",
    )
    quarantined = with_sql_columns(
        quarantine_table.read(), malformed="true", bad_time="false"
    )
    combined = with_sql_columns(readings_table.read(), malformed="false").unionByName(
        quarantined, allowMissingColumns=True
    )
    return combined.select(
        "line_id", "file_name", "malformed", *READING_COLUMNS, "bad_time"
    )


def upsert_telemetry_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into a copy of the readings table, and return it with each row's action."""
    out_dir = new_folder(spark, "upsert")
    readings_path = copy_table(spark, data_dir, "vehicle_telemetry", out_dir)
    dump_path = table_path(data_dir, _DUMP)
    return ingesting.upsert_dump(
        spark, dump_path, readings_path, f"{out_dir}/quarantine", layout="table"
    )
