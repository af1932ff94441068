"""Tests for the cleaning rules on hand-computed cases, and for rerunning the cleaning jobs."""

import pyarrow.parquet as pq
import pytest

from roadpulse import schemas
from roadpulse.functions.rules import SensorLimits
from roadpulse.operators.cleaning import (
    validate_and_flag_duplicates,
    get_clean_readings,
)
from roadpulse.plans.exporting import export_series
from roadpulse.sources.database import Database
from roadpulse.sources.tables import Table
from tests.rows import make_df, at_minute, reading, append_parquet, values

MIXED_READINGS = [
    reading(1),
    reading(2, date_time=at_minute(1)),
    reading(3, rpm=9001),
    reading(4, device_id=None, latitude=float("nan")),
    reading(5, is_valid=False),
]
EXPECTED_MIXED_COUNTS = {"loaded": 5, "invalid": 2, "duplicates": 1, "removed": 3}


@pytest.fixture
def readings(spark, tmp_path) -> str:
    return append_parquet(
        tmp_path / "readings", MIXED_READINGS, schemas.READINGS_SCHEMA
    )


@pytest.fixture
def audit(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "audit"), schemas.AUDIT_SCHEMA)


def test_validation_sets_invalid_reason(spark):
    min_values = {field: low for field, (low, _) in SensorLimits().ranges().items()}
    max_values = {field: high for field, (_, high) in SensorLimits().ranges().items()}
    cases = [
        (min_values, None),
        (max_values, None),
        (
            {"received_at": None, "device_id": "", "latitude": 0.0, "longitude": 0.0},
            None,
        ),
        ({"rpm": 9001}, "RPM fora da faixa: 9001"),
        (
            {"speed": -1, "latitude": 91.5},
            "Velocidade fora da faixa: -1; Latitude inválida: 91.5",
        ),
        ({"longitude": 181.0}, "Longitude inválida: 181.0"),
        ({"rpm": None, "speed": 300}, "Campo obrigatório ausente: rpm"),
        ({"latitude": float("nan")}, "Campo obrigatório ausente: latitude"),
    ]
    df = make_df(
        spark,
        [reading(n, **case) for n, (case, _) in enumerate(cases)],
        schemas.READINGS_SCHEMA,
    )
    actual = values(validate_and_flag_duplicates(df), "id", "invalid_reason")
    assert [reason for _, reason in actual] == [reason for _, reason in cases]
    assert values(get_clean_readings(df), "id") == [0, 1, 2]


def test_deduplication_keeps_lowest_id_and_ignores_invalid_rows(spark):
    duplicates = [reading(n, date_time=at_minute(0)) for n in (7, 3, 9)]
    invalid = [reading(n, date_time=at_minute(0), rpm=-1) for n in (1, 2)]
    validated_df = validate_and_flag_duplicates(
        make_df(spark, duplicates + invalid, schemas.READINGS_SCHEMA)
    )
    assert dict(values(validated_df, "id", "invalid_reason")) == {
        1: "RPM fora da faixa: -1",
        2: "RPM fora da faixa: -1",
        3: None,
        7: "Registro duplicado",
        9: "Registro duplicado",
    }


def test_export_files_are_sorted_and_replaced_on_rerun(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [reading(n, device_id=f"van-{n % 3}") for n in range(60)]
    for batch in (rows[:5], rows[5:]):
        readings_path = append_parquet(
            tmp_path / "readings", batch, schemas.READINGS_SCHEMA
        )
        export_series(session, readings_path, str(tmp_path / "export"))
    files = sorted((tmp_path / "export/v000002").glob("part-*"))
    assert len(files) > 1
    assert [n for f in files for n in pq.read_table(f)["row_no"].to_pylist()] == list(
        range(1, 61)
    )


def test_long_string_keys_are_compared_without_truncation(spark):
    df = make_df(
        spark,
        [{"n": 1, "name": "x" * 300 + suffix} for suffix in "ab"],
        "n int, name string",
    )
    with Database.embedded(spark) as database:
        database.create("named", "n int, name string", compared=["name"])
        for _ in range(2):
            database.insert_new(df, "named", ["name"])
        assert values(database.read("named", split_on="n"), "name") == values(
            df, "name"
        )
