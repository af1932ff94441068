from collections import Counter
from functools import cache
from math import exp, log, log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.llm import queries
from roadpulse.llm.lattice import END_OF_TEXT, Lattice, PieceMatcher, PieceModel
from roadpulse.llm.likelihood import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_lowercase_words,
    numbered,
    generate_text,
)

PIECES = [
    b" ",
    b"a",
    b"b",
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abab",
    b"an",
    b" th",
    "é".encode(),
]
MODEL = PieceModel.from_scores(
    {piece: -1.0 - rank / 3 for rank, piece in enumerate(PIECES)}
)
LOG_PROBS = dict(zip(MODEL.pieces, MODEL.log_probs))
MATCHER = PieceMatcher(MODEL.pieces)


def enumerate_segmentations(text):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in LOG_PROBS:
            yield from (
                [text[:end], *rest] for rest in enumerate_segmentations(text[end:])
            )


def get_weighted_segmentations(word):
    paths = enumerate_segmentations(b" " + word) if word else [[END_OF_TEXT]]
    return [(path, exp(sum(map(LOG_PROBS.get, path)))) for path in paths]


@cache
def marginal(word):
    return sum(weight for _, weight in get_weighted_segmentations(word))


@settings(deadline=None)
@given(st.lists(st.text("abé\x00", max_size=7).map(str.encode), min_size=1, max_size=5))
def test_lattice_marginalizes_over_all_segmentations(words):
    lattice = Lattice(words, MATCHER, MODEL)
    expected_counts = Counter()
    assert lattice.log_likelihoods() == pytest.approx(
        [log(marginal(word)) for word in words]
    )
    for count, word in enumerate(words, 1):
        for path, weight in get_weighted_segmentations(word):
            for piece in path:
                expected_counts[piece] += count * weight / marginal(word)
    actual = lattice.expected_counts(np.arange(1, len(words) + 1))
    assert actual == pytest.approx([expected_counts[piece] for piece in MODEL.pieces])


def test_long_word_does_not_underflow():
    (actual,) = Lattice([b"z" * 50_000], MATCHER, MODEL).log_likelihoods()
    assert actual == pytest.approx(LOG_PROBS[b" "] + 50_000 * LOG_PROBS[b"z"])


@pytest.mark.parametrize("frequent_tokens", [0, 20, 100_000])
def test_scores_match_reference_implementation(shuffling_spark, frequent_tokens):
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            generate_text(300, 1),
            generate_text(60_000, 2),
            generate_text(90, 3),
        ]
    )
    tokenized_docs = [[*split_lowercase_words(text), ""] for _, text in rows]
    held_out = [doc_id is not None and doc_id % 2 == 0 for doc_id, _ in rows]
    counts = Counter(
        t
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for t in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
            sum(log10(marginal(token.encode())) for token in tokens),
        )
        for (doc_id, _), tokens, is_held_out in zip(rows, tokenized_docs, held_out)
    ]
    docs = make_documents_df(
        shuffling_spark, rows, clashing=["token", "held_out", "content", "score"]
    )
    actual = score_documents(
        docs, F.col("doc_id") % 2 == 0, MODEL, 0, frequent_tokens
    ).collect()
    actual, expected = (
        sorted(map(tuple, x), key=lambda r: str(r[:3])) for x in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:] for row in actual] == [
        pytest.approx(row[5:], rel=1e-9) for row in expected
    ]


def test_adaptation_uses_only_training_texts(spark):
    def score_training_doc(held_out_text, adaptations):
        docs = make_documents_df(
            spark, [(1, generate_text(500, 1)), (2, held_out_text)]
        )
        scored = score_documents(docs, F.col("doc_id") == 2, MODEL, adaptations)
        return scored.filter("doc_id = 1").first().score

    adapted_score = score_training_doc("aba " * 900, adaptations=1)
    assert adapted_score == pytest.approx(
        score_training_doc("other", adaptations=1), rel=1e-12
    )
    assert adapted_score > score_training_doc("other", adaptations=0)


def test_handles_empty_input_and_empty_training_set(spark):
    assert (
        score_documents(make_documents_df(spark, []), F.lit(False), MODEL).collect()
        == []
    )
    (row,) = score_documents(
        make_documents_df(spark, [(1, "ab")]), F.lit(True), MODEL
    ).collect()
    assert row[:6] == (1, True, 2, 0, 0, 0)
    assert row.score == pytest.approx(log10(marginal(b"ab") * marginal(END_OF_TEXT)))


def test_query_scores_high_quality_held_out_documents_above_low_quality(
    spark, medium_fleet
):
    labels = queries.read_table(spark, medium_fleet, "labels")
    held_out = (
        queries.score_documents(spark, medium_fleet)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    means = dict(
        held_out.groupBy("quality").agg(F.expr("avg(score / n_tokens)")).collect()
    )
    assert means[0] + 1 < means[1] < 0
