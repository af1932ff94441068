"""Tests for sliced windows, global row numbering and exact quantiles against Python references."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from roadpulse.operators.joins import look_up
from roadpulse.operators.numbering import with_increasing_ids, with_row_numbers
from roadpulse.operators.quantiles import exact_quantiles
from roadpulse.operators.series import Series
from tests.compare import assert_same_rows
from tests.rows import make_df, values

SCHEMA = "key string, time int, id bigint, value int"
ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(scope="module")
def points() -> list[dict]:
    """Return skewed data with two hot keys (one null) and about half the rows at one time value."""
    rng = random.Random(3)
    return [
        {
            "key": rng.choice(["hot", "hot", None, f"cold-{rng.randrange(40)}"]),
            "time": rng.choice([50, rng.randrange(100)]),
            "id": n,
            "value": rng.choice([None, rng.randint(-9, 9)]),
        }
        for n in range(1200)
    ]


@pytest.fixture(scope="module")
def table(slicing_spark, points):
    return make_df(slicing_spark, points, SCHEMA)


@pytest.fixture(scope="module")
def series(table):
    return Series.of(table, ["key"], ORDER_COLUMNS)


def iter_prefixes(points):
    """Yield each point with the ordered points for its key, up to and including that point."""
    ordered = sorted(points, key=lambda p: (str(p["key"]), p["time"], p["id"]))
    for _, group in groupby(ordered, lambda p: p["key"]):
        group = list(group)
        yield from ((point, group[: n + 1]) for n, point in enumerate(group))


def test_hot_keys_are_split_into_bounded_slices(series, table, points):
    slice_sizes = table.groupBy("key", series.slice_no).count().collect()
    assert max(row["count"] for row in slice_sizes) < len(points) / 16
    slices_per_key = Counter(row.key for row in slice_sizes)
    assert {key for key, count in slices_per_key.items() if count > 1} == {"hot", None}


def test_small_table_is_not_sliced(spark, points):
    assert (
        Series.of(make_df(spark, points, SCHEMA), ["key"], ORDER_COLUMNS).is_hot is None
    )


# Keeping one row in 37 leaves most slices empty or shorter than the lookback window.
@pytest.mark.parametrize("one_in", [1, 37])
def test_look_back_crosses_slice_boundaries(series, table, points, one_in):
    result_df = series.look_back(
        table.filter(f"id % {one_in} = 0"),
        4,
        lambda window: {"recent": f"collect_list(id) OVER ({window} ROWS 4 PRECEDING)"},
    )
    expected = [
        (p["id"], [q["id"] for q in prefix[-5:]])
        for p, prefix in iter_prefixes(points[::one_in])
    ]
    assert result_df.columns == [*table.columns, "recent"]
    assert_same_rows(result_df.select("id", "recent").collect(), expected)


@pytest.mark.parametrize("one_in", [1, 37])
def test_running_aggregates_carry_across_slices(series, table, points, one_in):
    agg_funcs = {"sum": sum, "min": min, "max": max, "last": lambda items: items[-1]}
    result_df = series.running(
        table.filter(f"id % {one_in} = 0"), **{k: (k, "value") for k in agg_funcs}
    )
    expected = []
    for point, prefix in iter_prefixes(points[::one_in]):
        non_null = [p["value"] for p in prefix if p["value"] is not None]
        expected.append(
            (
                point["id"],
                *(agg(non_null) if non_null else None for agg in agg_funcs.values()),
            )
        )
    assert result_df.columns == [*table.columns, *agg_funcs]
    assert_same_rows(result_df.select("id", *agg_funcs).collect(), expected)


def test_runs_span_multiple_slices(series, table, points):
    result_df = series.runs(table, ["time"], "time <> previous.time", first="id")
    expected = [
        (
            p["id"],
            len({q["time"] for q in prefix}),
            next(q["id"] for q in prefix if q["time"] == p["time"]),
        )
        for p, prefix in iter_prefixes(points)
    ]
    assert_same_rows(result_df.select("id", "run_no", "first").collect(), expected)


def test_look_up_joins_hot_and_cold_keys(table, points):
    key_counts = Counter(p["key"] for p in points if p["key"])
    result_df = look_up(table, table.groupBy("key").count(), ["key"], "left")
    assert values(result_df, "id", "count") == [
        (p["id"], key_counts.get(p["key"])) for p in points
    ]


def test_numbering_follows_global_order_across_partitions(spark, points):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_df(session, points, SCHEMA)
    ordered = sorted(points, key=lambda p: (p["key"] is None, p["key"], p["id"]))

    numbered_df, row_count = with_row_numbers(df, ["key", "id"])
    assert row_count == len(points) and numbered_df.rdd.getNumPartitions() == 8
    assert [(r.row_no, r.id) for r in numbered_df.collect()] == [
        (n, p["id"]) for n, p in enumerate(ordered, 1)
    ]
    id_mapping = dict(
        values(with_increasing_ids(df, "new", ["key", "id"], after=99), "new", "id")
    )
    assert min(id_mapping) == 100 and list(id_mapping.values()) == [
        p["id"] for p in ordered
    ]


def test_exact_quantiles_match_numpy(slicing_spark):
    rng = random.Random(5)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-8, 12) for _ in range(700)],
        "one bucket": [1000 + rng.random() for _ in range(900)],
        "ties": [float(rng.choice([0, 0, 0, 1, 500])) for _ in range(401)],
        "four": [1.0, 2.0, 3.0, 4.0],
        "one": [-7.5],
    }
    levels = [0, 0.5, 0.9, 0.995, 1]
    rows = [{"key": key, "x": x} for key, group in groups.items() for x in group]
    df = make_df(slicing_spark, rows, "key string, x double")
    result_df = exact_quantiles(df, ["key"], "x", levels)
    expected = [
        (key, float(level), len(group), float(np.quantile(group, level)))
        for key, group in groups.items()
        for level in levels
    ]
    assert_same_rows(result_df.collect(), expected)


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    # In double precision, 0.29 * 100 is 28.999999999999996.
    df = spark.range(101).selectExpr("0 AS key", "id")
    assert exact_quantiles(df, ["key"], "id", [0.29]).first().quantile == 29.0
