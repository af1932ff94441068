"""Multi-stage pipelines in which each stage reads the previous stage's stored output."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions.clock import week_start
from roadpulse.functions.rules import DEFAULT_LIMITS, SensorLimits
from roadpulse.models.bundle import load_bundle
from roadpulse.models.fitting import FULL_FOREST, ForestParams
from roadpulse.operators.alerts import alert_rows
from roadpulse.operators.frames import with_sql_columns
from roadpulse.plans.cleaning import clean_readings, received_in
from roadpulse.plans.ingesting import (
    append_messages,
    ingest_messages,
    get_message_ledger,
    get_new_messages,
)
from roadpulse.plans.scoring import score_latest
from roadpulse.plans.training import train_detector
from roadpulse.sources.folders import Folder
from roadpulse.sources.locations import append_alerts, read_readings
from roadpulse.sources.tables import Table


def clean_train_score(
    spark: SparkSession,
    readings: str,
    output: str,
    run_id: str,
    limits: SensorLimits = DEFAULT_LIMITS,
    size: ForestParams = FULL_FOREST,
) -> DataFrame:
    """Clean, train and score, writing clean, audit, bundle and alerts under ``output``.

    Give each scheduled run a unique run_id, such as its date. Rerunning with the same run_id
    skips completed stages. Returns the scored vehicles.
    """
    clean_path = f"{output}/clean"
    bundle_path = f"{output}/bundle"
    marker_dir = Folder(spark, f"{output}/runs/{run_id}")

    def run_stage_once(stage: str, stage_fn: Callable[[], object]) -> None:
        if not (marker_dir / stage).exists():
            stage_fn()
            marker_dir.write_text(stage, "")

    run_stage_once(
        "cleaned",
        lambda: clean_readings(spark, readings, clean_path, f"{output}/audit", limits),
    )
    run_stage_once(
        "trained", lambda: train_detector(spark, clean_path, bundle_path, size)
    )
    return score_latest(spark, clean_path, bundle_path, f"{output}/alerts")


def messages_to_alerts(
    spark: SparkSession,
    messages: str,
    bundle: str,
    output: str,
    limits: SensorLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Ingest, clean and score, writing readings, quarantine, clean, audit and alerts under ``output``.

    Returns the scored vehicles.
    """
    readings_path = f"{output}/readings"
    clean_path = f"{output}/clean"
    ingest_messages(spark, messages, readings_path, f"{output}/quarantine")
    clean_readings(spark, readings_path, clean_path, f"{output}/audit", limits)
    return score_latest(spark, clean_path, bundle, f"{output}/alerts")


def run_weekly_cycles(
    spark: SparkSession,
    messages: str,
    readings: str,
    audit: str,
    alerts: str,
    quarantine: str,
    bundle: str,
    limits: SensorLimits = DEFAULT_LIMITS,
) -> None:
    """Ingest, clean in place and score each week that has new messages, oldest first.

    New readings get ids above the high-water mark of the readings, audit and alerts tables, and
    each alert records its cycle_week. An interrupted cycle is resumed first. Late-arriving
    messages are processed by the next run as an additional cycle for their week.
    """
    model = load_bundle(spark, bundle)
    journal = Folder(spark, f"{readings}/_ledger/cycles")
    max_audited_id = Table(spark, audit, schemas.AUDIT_SCHEMA).highest("original_id")
    max_alerted_id = Table(spark, alerts, schemas.ALERTS_SCHEMA).highest("telemetry_id")
    Table(spark, readings, schemas.READINGS_SCHEMA).retire_ids(
        max(max_audited_id, max_alerted_id)
    )
    get_message_ledger(spark, readings).folder.create()

    def run_cycle(cycle_no: int) -> None:
        week_text = journal.read_text(f"begun-{cycle_no}/week")
        week = date.fromisoformat(week_text) if week_text else None
        if not (journal / f"ingested-{cycle_no}").exists():
            week_messages = get_new_messages(spark, messages, readings).filter(
                received_in(week)
            )
            append_messages(week_messages, readings, quarantine)
            journal.write_text(f"ingested-{cycle_no}", "")
        clean_readings(spark, readings, readings, audit, limits)
        raised_alerts = alert_rows(model.score_latest(read_readings(spark, readings)))
        cycle_alerts = raised_alerts.withColumn("cycle_week", F.lit(week).cast("date"))
        append_alerts(cycle_alerts, alerts, schemas.CYCLE_ALERTS_SCHEMA)
        journal.write_text(f"ended-{cycle_no}", "")

    last_cycle_no = max(journal.numbers("begun-"), default=0)
    if last_cycle_no and not (journal / f"ended-{last_cycle_no}").exists():
        run_cycle(last_cycle_no)
    pending_messages = with_sql_columns(
        get_new_messages(spark, messages, readings), monday=week_start("received_at")
    )
    pending_weeks = [
        week for (week,) in pending_messages.select("monday").distinct().collect()
    ]
    for cycle_no, week in enumerate(
        sorted(pending_weeks, key=lambda day: day or date.max), last_cycle_no + 1
    ):
        with journal.publishing(f"begun-{cycle_no}") as entry:
            entry.write_text("week", str(week or ""))
        run_cycle(cycle_no)
