from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.llm import queries
from roadpulse.llm.knapsack import fit_budget
from roadpulse.llm.mixing import MixConfig, named_weights, plan_mix, apply_mix_plan
from roadpulse.operators.frames import create_small_df
from tests.llm.corpus import to_multiset, split_words

SCHEMA = "doc_id long, source string, size long"


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def sum_by_source(rows, column):
    totals = Counter()
    for row in rows:
        totals[row.source] += row[column]
    return dict(totals)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_knapsack_finds_sum_closest_to_budget(counts, data):
    lengths = np.array([*counts])
    available = np.array([*counts.values()])
    budget = data.draw(st.integers(0, int(lengths @ available)))
    selected = fit_budget(lengths, available, budget, seed=1)
    sums = (
        int(lengths @ choice) for choice in product(*(range(n + 1) for n in available))
    )
    assert (0 <= selected).all() and (selected <= available).all()
    assert selected @ lengths == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_proportionally():
    lengths = np.arange(5, 3000)
    counts = np.full(2995, 10**7)
    budget = int(lengths @ counts) // 3 + 1
    selected = fit_budget(lengths, counts, budget, seed=0)
    assert (
        selected @ lengths == budget and np.abs(selected / counts - 1 / 3).max() < 0.01
    )


def test_edge_case_sources_meet_targets_regardless_of_partitioning(spark):
    sources = ["hot"] * 6 + ["", "Z", "a", "\uff5e", "\U0001f600", None]
    rows = [
        (i, sources[i % 12], 7 if i % 5 < 2 else 1 + i * i % 47) for i in range(900)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, "a", 3),
        (None, "a", 3),
        (1, "a", None),
        (2, "void", 0),
    ]
    docs = create_small_df(spark, rows, SCHEMA).withColumns(
        {"key": F.lit(1), "taken": F.lit("x")}
    )
    plan_df = plan_mix(docs, F.col("size"), queries.MIX_CONFIG)
    actual = plan_df.collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in rows
    )
    sizes = sum_by_source(actual, "size")
    sampled_sizes = sum_by_source(actual, "taken")
    assert {row.source: row.source_size for row in actual} == sizes
    assert {row.source: row.target for row in actual} == pytest.approx(
        compute_expected_targets(sizes)
    )
    assert all(
        abs(sampled_sizes[row.source] - row.target) <= 0.5 and row.copies <= 2
        for row in actual
    )
    assert (
        sum_by_source(apply_mix_plan(plan_df).collect(), "size") | {"void": 0}
        == sampled_sizes
    )
    assert to_multiset(
        plan_mix(docs.repartition(5), F.col("size"), queries.MIX_CONFIG)
    ) == to_multiset(actual)


def test_seed_changes_sample_and_unlisted_sources_are_excluded(spark):
    docs = create_small_df(spark, [(i, "ab"[i % 2], 10) for i in range(200)], SCHEMA)
    configs = [
        MixConfig(named_weights({"a": 1}), budget=0.25, seed=seed) for seed in (1, 2)
    ]
    first, second = (
        to_multiset(apply_mix_plan(plan_mix(docs, F.col("size"), c)).select("doc_id"))
        for c in configs
    )
    assert len(first) == len(second) == 50 and first != second
    assert all(doc_id % 2 == 0 for (doc_id,) in first + second)


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(
            create_small_df(spark, [], SCHEMA), F.col("size"), queries.MIX_CONFIG
        ).count()
        == 0
    )


def test_query_uses_word_count_as_document_size(spark, small_fleet):
    docs = queries.read_table(spark, small_fleet, "documents").collect()
    actual = queries.mix_documents(spark, small_fleet).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (d.doc_id, len(split_words(d.text))) for d in docs
    )
    assert sum(r.taken for r in actual) == pytest.approx(
        1.5 * sum(r.size for r in actual), rel=0.01
    )
