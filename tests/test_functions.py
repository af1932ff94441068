"""Tests for row-level parsers, SQL expression helpers and validation rules."""

import json
import random
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.functions import clock, parsing
from roadpulse.functions.geo import distance_km
from roadpulse.functions.rules import SensorLimits
from roadpulse.functions.sql import double_literal, quote
from tests.rows import make_df


def parse_texts(spark, parser, texts):
    df = make_df(spark, [{"text": text} for text in texts], "text string")
    return dict(df.selectExpr("text", parser("text")).collect())


# The malformed values below are synthetic.
@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            parsing.parse_sensor,
            {"0": 0, "-40": -40, "007": 7, "999999999": 999_999_999},
            ["", "+1", " 1", "1\n", "1.0", "1000000000", "٤", None],
        ),
        (
            parsing.parse_coordinate,
            {"5": 5.0, "-23.500": -23.5},
            ["", ".5", "5.", "1e3", "NaN", "Infinity", "5d"],
        ),
        (
            parsing.parse_satellite_time,
            {
                "20240229235959": datetime(2024, 2, 29, 23, 59, 59),
                "20250309023000.5": datetime(2025, 3, 9, 2, 30, 0, 500_000),
            },
            [
                "60001",
                "20250229000000",
                "20250101240000",
                "20250101000060",
                "20250101000000.",
            ],
        ),
        (
            parsing.parse_time,
            {"2025-03-09T02:30:00.000001": datetime(2025, 3, 9, 2, 30, 0, 1)},
            ["60001", "2025-03-09", "2025-3-9 02:30:00", "2025-03-09 02:30:00Z"],
        ),
    ],
)
def test_parsers_accept_valid_fields_and_return_null_otherwise(
    slicing_spark, reader, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    assert parse_texts(slicing_spark, reader, expected) == expected


def test_parse_string_array_matches_strict_json_parser(spark):
    def parse_reference(text):
        try:
            parsed = json.loads(text)
        except ValueError:
            return None
        return (
            parsed
            if isinstance(parsed, list) and all(isinstance(s, str) for s in parsed)
            else None
        )

    rng = random.Random(0)
    fuzz_tokens = [*'[]",\\ \n\x0b\x7f1n', '"a"', '""', "\\u00e9", "\\u12", "null", ""]
    texts = set()
    for _ in range(15_000):
        tokens = ["[", '"', "x", '"', ",", '"', "y", '"', "]", ""]
        for index in rng.sample(range(len(tokens)), rng.randint(1, 3)):
            tokens[index] = rng.choice(fuzz_tokens) + rng.choice(["", tokens[index]])
        texts.add("".join(tokens))
    expected = {text: parse_reference(text) for text in texts}
    assert sum(parsed is not None for parsed in expected.values()) > 200
    assert parse_texts(spark, parsing.parse_string_array, texts) == expected


def test_parse_string_array_handles_large_payloads(spark):
    strings = ["é\n" * 100_000, *map(str, range(100_000))]
    payload = json.dumps(strings)
    assert parse_texts(spark, parsing.parse_string_array, [payload]) == {
        payload: strings
    }


@settings(max_examples=25, deadline=None, database=None)
@given(text=st.text("a'\\\"\n%é"), number=st.floats(allow_nan=False))
def test_literals_round_trip_through_sql(spark, text, number):
    assert tuple(
        spark.sql(f"SELECT {quote(text)}, {double_literal(number)}").first()
    ) == (text, number)


def test_timestamp_arithmetic_ignores_daylight_saving(slicing_spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 250_000)
    df = make_df(slicing_spark, [{"t": dst_gap_time}], "t timestamp_ntz").selectExpr(
        clock.seconds_between("TIMESTAMP_NTZ '2025-03-09 01:30:00'", "t"),
        clock.from_micros(clock.to_micros("t")),
        clock.truncate_to_hour("t"),
        clock.week_start("t"),
    )
    assert tuple(df.first()) == (
        3600.25,
        dst_gap_time,
        datetime(2025, 3, 9, 2),
        date(2025, 3, 3),
    )


def test_distance_across_the_date_line(spark):
    east, west = (
        f"named_struct('latitude', 0D, 'longitude', {x}D)" for x in (179.5, -179.5)
    )
    assert spark.sql(f"SELECT {distance_km(east, west)}").first()[0] == pytest.approx(
        111.195, 1e-5
    )


def test_sensor_limits_reject_empty_range():
    with pytest.raises(ValueError, match="speed"):
        SensorLimits(speed=(10, 5))
