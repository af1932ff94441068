"""Tests for the upload and CSV export ingestion jobs. All malformed inputs are synthetic."""

import json

import pytest

from roadpulse import schemas
from roadpulse.plans import chains, ingesting
from roadpulse.queries.uploads import ingest_clean_score_cycles
from roadpulse.queries.uploads_sql import CYCLE_OUTCOMES
from roadpulse.sources.locations import read_readings
from roadpulse.sources.tables import Table
from tests.compare import assert_matches_sql
from tests.rows import at_minute, reading, stopping_at, append_parquet, values

STORED, NEW = (f"2025030300{n:02d}00,2000,60,90,40,-23.5,-46.6" for n in (1, 2))
HEADER = "id,vehicle_id,date_time,rpm,speed,coolant_temp,engine_load,latitude,longitude,received_at"


def make_message(message_id, *records):
    envelope = {
        "message_id": message_id,
        "device_id": "van",
        "received_at": at_minute(9),
    }
    return envelope | {"payload": json.dumps(records) if records else "[cut"}


@pytest.fixture
def messages(spark, tmp_path) -> str:
    rows = [
        make_message(2, NEW, "torn"),
        make_message(1, STORED, "60000,0,0,0,0,0,0", NEW),
        make_message(3),
    ]
    return append_parquet(tmp_path / "messages", rows * 2, schemas.MESSAGES_SCHEMA)


@pytest.fixture
def exports(tmp_path) -> str:
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        f"{HEADER}\r\n1,van,2025-03-03 00:01:00,1,2,3,4,5,6,\r\ncut\n"
    )
    (export_dir / "b.csv").write_text(
        f"{HEADER}\n1,bus,,7,2,3,4,5,6,\n\n2,van,60001,n/a,2,3,4,5,6,"
    )
    return str(export_dir)


def test_ingestion_appends_each_record_once_with_increasing_ids(
    spark, tmp_path, messages
):
    readings = Table(
        spark, str(tmp_path / "readings"), schemas.INGESTED_READINGS_SCHEMA
    )
    quarantine = Table(
        spark, str(tmp_path / "quarantine"), schemas.MALFORMED_UPLOADS_SCHEMA
    )
    with stopping_at(Table, "append", call=2):
        ingesting.ingest_messages(spark, messages, readings.path, quarantine.path)
    ingesting.ingest_messages(spark, messages, readings.path, quarantine.path)
    append_parquet(
        tmp_path / "messages", [make_message(0, NEW)], schemas.MESSAGES_SCHEMA
    )
    ingesting.ingest_messages(spark, messages, readings.path, quarantine.path)

    stored_rows = values(readings.read(), "id", *schemas.UPLOAD_KEY, "is_valid")
    assert len({row[0] for row in stored_rows}) == 5
    assert [row[1:] for row in stored_rows] == [
        (1, 0, True),
        (1, 1, False),
        (1, 2, True),
        (2, 0, True),
        (0, 0, True),
    ]
    assert values(quarantine.read(), *schemas.UPLOAD_KEY, "reason", "raw_text") == [
        (2, 1, "bad_record", "torn"),
        (3, -1, "bad_payload", "[cut"),
    ]


def test_merge_is_idempotent(spark, tmp_path, messages):
    readings_path = append_parquet(
        tmp_path / "readings", [reading(1)], schemas.READINGS_SCHEMA
    )
    audit = Table(spark, str(tmp_path / "audit"), schemas.INGESTED_AUDIT_SCHEMA)

    def run_merge():
        quarantine_path = str(tmp_path / "quarantine")
        merged_df = ingesting.merge_messages(
            spark, messages, readings_path, audit.path, quarantine_path
        )
        return [
            row[2:]
            for row in values(merged_df, *schemas.UPLOAD_KEY, "outcome", "stored_id")
        ]

    assert run_merge() == [
        ("stored", 1),
        ("invalid", None),
        ("inserted", None),
        ("repeat", None),
    ]
    assert run_merge() == [
        ("stored", 1),
        ("invalid", None),
        ("stored", 2),
        ("stored", 2),
    ]
    stored_rows = [
        row.asDict()
        for row in read_readings(spark, readings_path).orderBy("id").collect()
    ]
    assert stored_rows == [reading(1), reading(2, received_at=at_minute(9))]
    assert values(audit.read(), "invalid_reason") == [
        "Campo obrigatório ausente: date_time"
    ]


def test_csv_exports_are_imported_in_file_order(spark, tmp_path, exports):
    readings = Table(spark, str(tmp_path / "typed"), schemas.DUMP_READINGS_SCHEMA)
    quarantine = Table(spark, str(tmp_path / "quarantine"), schemas.DUMP_LINES_SCHEMA)
    with pytest.raises(ingesting.TimestampParseError, match="Reading 2 in b.csv"):
        ingesting.import_dump(
            spark, exports, readings.path, quarantine.path, strict=True
        )
    assert not readings.exists()

    ingesting.import_dump(spark, exports, readings.path, quarantine.path)
    rows = values(
        readings.read(), "line_id", "id", "device_id", "date_time", "rpm", "bad_time"
    )
    assert [row[1:] for row in rows] == [
        (1, "van", at_minute(1), 1, False),
        (1, "bus", None, 7, False),
        (2, "van", None, None, True),
    ]
    assert values(quarantine.read(), "file_name", "line") == [("a.csv", "cut")]


def test_upsert_is_atomic_and_idempotent(spark, tmp_path, exports):
    readings_path = append_parquet(
        tmp_path / "readings", [reading(1), reading(3)], schemas.READINGS_SCHEMA
    )
    args = (spark, exports, readings_path, str(tmp_path / "quarantine"))
    with stopping_at(Table, "replace", call=2):
        ingesting.upsert_dump(*args)
    assert values(read_readings(spark, readings_path), "id", "rpm") == [
        (1, 2000),
        (3, 2000),
    ]

    actions = values(ingesting.upsert_dump(*args), "id", "action")
    assert actions == [(1, "updated"), (2, "inserted"), (3, "unchanged")]
    assert set(values(ingesting.upsert_dump(*args), "action")) == {"unchanged"}
    assert values(read_readings(spark, readings_path), "id", "rpm", "is_valid") == [
        (1, 7, True),
        (2, None, None),
        (3, 2000, True),
    ]


def record(minute, rpm):
    return f"2025030300{minute:02d}00,{rpm},60,90,40,-23.5,-46.6"


def test_weekly_cycle_outcomes_match_reference_sql(spark, small_fleet, empty_fleet):
    result_df = ingest_clean_score_cycles(spark, small_fleet)
    row_count = assert_matches_sql(result_df.drop("id"), CYCLE_OUTCOMES, small_fleet)
    ids = [
        row[-1] for row in values(result_df, "cycle_week", *schemas.UPLOAD_KEY, "id")
    ]
    assert row_count and ids == sorted(set(ids))
    assert ingest_clean_score_cycles(spark, empty_fleet).isEmpty()


def test_interrupted_cycle_resumes_and_ingests_late_messages(
    spark, tmp_path, small_fleet
):
    readings_path = append_parquet(
        tmp_path / "readings", [reading(1), reading(2)], schemas.READINGS_SCHEMA
    )
    existing_alert = {"telemetry_id": 70, "alert_type": "ANOMALIA_RANDOM_FOREST"}
    append_parquet(tmp_path / "alerts", [existing_alert], schemas.ALERTS_SCHEMA)
    alerts = Table(spark, str(tmp_path / "alerts"), schemas.CYCLE_ALERTS_SCHEMA)
    audit = Table(spark, str(tmp_path / "audit"), schemas.AUDIT_SCHEMA)

    def run_cycles(*new_messages):
        messages_path = append_parquet(
            tmp_path / "messages", new_messages, schemas.MESSAGES_SCHEMA
        )
        table_paths = (readings_path, audit.path, alerts.path, str(tmp_path / "aside"))
        chains.run_weekly_cycles(spark, messages_path, *table_paths, small_fleet)

    with stopping_at(chains, "append_alerts"):
        run_cycles(make_message(5, record(3, 8000), record(4, 12000)))
    run_cycles(make_message(4, record(5, 8500)))
    run_cycles()
    assert values(read_readings(spark, readings_path), "id") == [1, 2, 71, 73]
    assert values(audit.read(), "original_id") == [72]
    alert_weeks = dict(values(alerts.read(), "telemetry_id", "cycle_week"))
    assert alert_weeks == {70: None, 71: at_minute(0).date(), 73: at_minute(0).date()}
