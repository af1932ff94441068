"""Queries that replay a stored table through a streaming job and return its output tables."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.models.bundle import load_bundle, save_bundle
from roadpulse.models.fitting import SMALL_FOREST, ForestParams
from roadpulse.operators.cleaning import union_clean_and_audit
from roadpulse.schemas import READING_VALUES, UPLOAD_KEY
from roadpulse.sources.fleet import read_table
from roadpulse.sources.replay import TableReplayer
from roadpulse.sources.tables import BatchTable
from roadpulse.sources.workspace import new_folder
from roadpulse.streaming import boxes, gaps, readings, scoring
from roadpulse.streaming.runner import ZERO_INTERVAL_TRIGGER

# The column that determines each table's replay order.
_ARRIVAL_ORDER = {
    "device_log": "seq",
    "queue_lines": "line_id",
    "uplink_messages": "message_id",
    "vehicle_telemetry": "id",
}
_ALERT_COLUMNS = (
    "telemetry_id",
    "device_id",
    "date_time",
    "anomaly_score",
    "alert_message",
)


def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute snapshot records built from a stream of raw events."""
    replayer, out_dir = _create_replay(spark, data_dir, "device_log")
    records_path = f"{out_dir}/records"
    replayer.feed(
        boxes.stream_snapshots(
            spark, replayer.inbox, records_path, out_dir, pace=ZERO_INTERVAL_TRIGGER
        )
    )
    return boxes.current_records(spark, records_path)


def stream_power_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the power losses detected in a stream of raw events."""
    replayer, out_dir = _create_replay(spark, data_dir, "device_log")
    losses_path = f"{out_dir}/losses"
    replayer.feed(
        boxes.stream_power_loss(
            spark, replayer.inbox, losses_path, out_dir, pace=ZERO_INTERVAL_TRIGGER
        )
    )
    return boxes.current_power_losses(spark, losses_path)


def stream_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued record with its micro-batch and payload numbers."""
    replayer, out_dir = _create_replay(spark, data_dir, "queue_lines")
    outbox = BatchTable(spark, f"{out_dir}/outbox", schemas.OUTBOX_SCHEMA)
    replayer.feed(
        boxes.stream_payloads(
            spark, replayer.inbox, outbox.path, out_dir, pace=ZERO_INTERVAL_TRIGGER
        )
    )
    records = outbox.read().selectExpr(
        "*", "posexplode(contents) AS (record_no, entry)"
    )
    return records.selectExpr(
        "entry.line_id",
        "device_id",
        "entry.record",
        "batch AS round_no",
        "batch_no AS payload_no",
        "record_no",
    )


def stream_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid and invalid readings ingested from a stream of uploads."""
    replayer, out_dir = _create_replay(spark, data_dir, "uplink_messages")
    valid_table = BatchTable(
        spark, f"{out_dir}/readings", schemas.INGESTED_READINGS_SCHEMA
    )
    audit_table = BatchTable(spark, f"{out_dir}/audit", schemas.INGESTED_AUDIT_SCHEMA)
    sink_paths = (valid_table.path, audit_table.path, f"{out_dir}/quarantine")
    replayer.feed(
        readings.stream_ingest(
            spark, replayer.inbox, *sink_paths, out_dir, pace=ZERO_INTERVAL_TRIGGER
        )
    )
    return union_clean_and_audit(valid_table.read(), audit_table.read()).select(
        *UPLOAD_KEY, *READING_VALUES, "invalid_reason"
    )


def stream_clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's validation result, computed once on arrival."""
    replayer, out_dir = _create_replay(spark, data_dir, "vehicle_telemetry")
    clean_table = BatchTable(spark, f"{out_dir}/clean", schemas.READINGS_SCHEMA)
    audit_table = BatchTable(spark, f"{out_dir}/audit", schemas.LINKED_AUDIT_SCHEMA)
    sink_paths = (clean_table.path, audit_table.path)
    replayer.feed(
        readings.stream_clean(
            spark, replayer.inbox, *sink_paths, out_dir, pace=ZERO_INTERVAL_TRIGGER
        )
    )
    validated = union_clean_and_audit(clean_table.read(), audit_table.read())
    return validated.select("id", "device_id", "invalid_reason", "duplicate_of")


def stream_hourly_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sensor aggregates per vehicle, computed from a stream of readings."""
    replayer, out_dir = _create_replay(spark, data_dir, "vehicle_telemetry")
    replayer.feed(
        readings.stream_hourly(
            spark,
            replayer.inbox,
            f"{out_dir}/hours",
            out_dir,
            pace=ZERO_INTERVAL_TRIGGER,
        )
    )
    return readings.current_hours(spark, f"{out_dir}/hours")


def stream_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps left in each vehicle's time series after all late data has arrived."""
    replayer, out_dir = _create_replay(spark, data_dir, "vehicle_telemetry")
    replayer.feed(
        gaps.stream_gaps(
            spark,
            replayer.inbox,
            f"{out_dir}/gaps",
            out_dir,
            pace=ZERO_INTERVAL_TRIGGER,
        )
    )
    return gaps.current_gaps(spark, f"{out_dir}/gaps")


def stream_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's health status after all readings have arrived."""
    replayer, out_dir = _create_replay(spark, data_dir, "vehicle_telemetry")
    status_path = f"{out_dir}/status"
    replayer.feed(
        scoring.stream_status(
            spark, replayer.inbox, data_dir, status_path, out_dir, ZERO_INTERVAL_TRIGGER
        )
    )
    return scoring.read_current_status(spark, status_path)


def stream_live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised by scoring each reading on arrival."""
    replayer, out_dir = _create_replay(spark, data_dir, "vehicle_telemetry")
    alerts_table = BatchTable(spark, f"{out_dir}/alerts", scoring.LIVE_ALERTS_SCHEMA)
    replayer.feed(
        scoring.stream_alerts(
            spark,
            replayer.inbox,
            data_dir,
            alerts_table.path,
            out_dir,
            ZERO_INTERVAL_TRIGGER,
        )
    )
    return alerts_table.read().select(*_ALERT_COLUMNS)


def stream_model_swap(
    spark: SparkSession, data_dir: str, size: ForestParams = SMALL_FOREST
) -> DataFrame:
    """Return live alerts and their bundle versions while a second stream retrains the model.

    Version 1 is the stored model. The readings arrive in three batches. Each is scored while a new
    bundle is trained on all readings so far. The next batch uses that bundle, without restarting
    the scoring query.
    """
    replayer, out_dir = _create_replay(spark, data_dir, "vehicle_telemetry")
    bundle_path = f"{out_dir}/bundle"
    alerts_table = BatchTable(spark, f"{out_dir}/alerts", scoring.LIVE_ALERTS_SCHEMA)
    save_bundle(load_bundle(spark, data_dir), bundle_path)
    with ExitStack() as stack:
        scoring_query = scoring.stream_alerts(
            spark,
            replayer.inbox,
            bundle_path,
            alerts_table.path,
            f"{out_dir}/scoring",
            ZERO_INTERVAL_TRIGGER,
        )
        stack.callback(scoring_query.stop)
        training_query = scoring.stream_retraining(
            spark,
            replayer.inbox,
            bundle_path,
            f"{out_dir}/training",
            size,
            ZERO_INTERVAL_TRIGGER,
        )
        stack.callback(training_query.stop)
        for _ in replayer.releases():
            scoring_query.processAllAvailable()
            training_query.processAllAvailable()
    return alerts_table.read().selectExpr(
        *_ALERT_COLUMNS, "batch AS batch_no", "bundle_version"
    )


def _create_replay(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[TableReplayer, str]:
    """Return a replayer for the table and a new directory for the stream's checkpoint and outputs."""
    out_dir = new_folder(spark, "stream")
    return (
        TableReplayer(
            read_table(spark, data_dir, table), _ARRIVAL_ORDER[table], out_dir
        ),
        out_dir,
    )
