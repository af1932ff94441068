from collections import Counter
from math import log

import pytest

from roadpulse.llm import queries
from roadpulse.llm.quality import (
    QualityRules,
    fit_log_ratios,
    evaluate_quality,
    get_trusted_ids,
)
from roadpulse.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    numbered,
    generate_text,
    split_words,
)

ZERO_WEIGHTS = [0.0] * QualityRules().buckets


def compute_expected_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_statistics_match_reference_implementation(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x A b c y a b c <#> $5 & 10% | *",
        " ".join(distinct_words[:49]),
        " ".join(distinct_words),
        " ".join(distinct_words[:30] + ["x"] * 30),
        " ".join(distinct_words[:29] + ["x"] * 31),
        generate_text(150_000, 1) + " spam" * 50_000,
        generate_text(300, 2),
    ]
    docs = make_documents_df(
        spark, numbered(texts), clashing=["kept", "row", "n_words", "bucket"]
    )
    quality_df = evaluate_quality(docs, ZERO_WEIGHTS)
    assert quality_df.columns[:4] == ["doc_id", "text", "row", "bucket"]
    expected = [
        (i, *(stats := compute_expected_stats(text)), not stats[-1], 0.0)
        for i, text in numbered(texts)
    ]
    assert to_multiset(quality_df.drop("text", "row", "bucket")) == to_multiset(
        expected
    )


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    docs = make_documents_df(spark, [(1, "good text"), (2, "bad text"), (None, None)])
    rules = QualityRules(min_words=1, pseudo_count=1, min_log_ratio=0)
    trusted_ids = create_small_df(spark, [(1,), (1,), (None,), (99,)], "doc_id long")
    quality_df = evaluate_quality(docs, fit_log_ratios(docs, trusted_ids, rules), rules)
    actual = {row.doc_id: (row.log_ratio, row.kept) for row in quality_df.collect()}
    assert actual == {
        1: (pytest.approx(2 * log(2 / 1.5) / 3, abs=1e-4), True),
        2: (pytest.approx(2 * log(1 / 1.5) / 3, abs=1e-4), False),
        None: (0.0, False),
    }


def test_log_ratios_are_zero_without_documents_or_trusted_ids(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        fit_log_ratios(make_documents_df(spark, [(1, generate_text(80, 1))]), empty_df)
        == ZERO_WEIGHTS
    )
    assert (
        evaluate_quality(empty_df, fit_log_ratios(empty_df, empty_df)).collect() == []
    )


def test_trusted_ids_exclude_conflicting_and_missing_quality_labels(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 0),
        (3, 0, 0),
        (4, None, 0),
        (5, 1, None),
    ]
    labels = create_small_df(spark, rows, "doc_id long, quality int, toxic int")
    assert to_multiset(get_trusted_ids(labels)) == to_multiset([(1,), (5,)])


def test_predicts_held_out_labels(spark, medium_fleet):
    docs, labels = (
        queries.read_table(spark, medium_fleet, t) for t in ("documents", "labels")
    )
    quality_df = evaluate_quality(
        docs, fit_log_ratios(docs, get_trusted_ids(labels.filter("doc_id % 3 > 0")))
    )
    held_out = quality_df.filter("doc_id % 3 = 0 AND NOT base_failed").join(
        labels, "doc_id"
    )
    confusion_matrix = to_multiset(held_out.select("quality", "kept"))
    assert confusion_matrix[1, True] >= 30 * confusion_matrix[1, False]
    assert (
        confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]
        and confusion_matrix[0, False] >= 5
    )


def test_query_avoids_python_udfs_and_shuffles_and_tokenizes_once(spark, small_fleet):
    execution = (
        queries.document_quality(spark, small_fleet)
        .filter("kept")
        ._jdf.queryExecution()
    )
    plan = execution.executedPlan().toString()
    assert (
        plan.count("regexp_extract_all(coalesce(text") == 2
    )  # Once for words and once for symbols
    assert not any(name in plan for name in ("Python", "Arrow", "Exchange"))
