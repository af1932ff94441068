"""Tests for cleaning a stored table, which shuffles only the rows that may be duplicates."""

import random

import pytest

from roadpulse import schemas
from roadpulse.operators import cleaning
from tests.rows import make_df, reading, values


def get_shuffle_write_bytes(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.mark.parametrize("words", [1, 1000])
def test_filter_false_positives_do_not_change_validation_results(
    spark, monkeypatch, words
):
    monkeypatch.setattr(cleaning, "_FILTER_WORDS", words)
    rows = [reading(n, rpm=(2000, None, 9500)[n % 3], latitude=0.0) for n in range(300)]
    duplicates = [
        row | {"id": 1000 + row["id"], "latitude": -0.0} for row in rows[:100]
    ]
    readings_df = make_df(
        spark, rows + duplicates + rows[250:], schemas.READINGS_SCHEMA
    )
    actual_df = cleaning.validate_table(readings_df)
    expected_df = cleaning.validate_and_flag_duplicates(readings_df)
    assert values(actual_df, "id", "invalid_reason") == values(
        expected_df, "id", "invalid_reason"
    )
