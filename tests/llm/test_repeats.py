from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.llm.columns import utf8_bytes
from roadpulse.llm.records import search_splitters, pack_records, unpack_records
from roadpulse.llm.repeats import remove_byte_spans, find_repeats, remove_repeats
from roadpulse.llm.suffix_array import suffix_ranks
from roadpulse.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    apply_random_edits,
    numbered,
    generate_text,
)

TRIPLES = st.lists(
    st.tuples(*[st.sampled_from([0, 1, 255, 2**40, 2**62])] * 3), max_size=12
)


def brute_force_repeated_spans(rows, width):
    """Yield each row's id, its repeated byte spans, and the bytes left after removing them."""
    texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        t[pos : pos + width] for t in texts for pos in range(len(t) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        covered = np.zeros(len(text), dtype=bool)
        for pos in range(len(text) - width + 1):
            covered[pos : pos + width] |= ngram_counts[text[pos : pos + width]] > 1
        spans = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(
            -1, 2
        )
        remaining = np.frombuffer(text, np.uint8)[~covered].tobytes()
        yield doc_id, tuple(map(tuple, spans.tolist())), remaining


def collect_results(repeats_df):
    df = repeats_df.select(
        "doc_id", "repeats", remove_byte_spans(utf8_bytes("text"), F.col("repeats"))
    )
    return to_multiset(
        (i, tuple(map(tuple, spans)), bytes(remaining))
        for i, spans, remaining in df.collect()
    )


def matrix(triples):
    return np.array(triples, dtype=np.int64).reshape(-1, 3).T


@settings(deadline=None)
@given(TRIPLES, TRIPLES)
def test_record_packing_round_trip_and_splitter_search(records, splitters):
    assert np.array_equal(
        unpack_records(pack_records(-matrix(records))), -matrix(records)
    )
    left, right = search_splitters(
        unpack_records(pack_records(matrix(records))), matrix(splitters)
    )
    assert left.tolist() == [sum(s < record for s in splitters) for record in records]
    assert right.tolist() == [sum(s <= record for s in splitters) for record in records]


def test_suffix_ranks_are_globally_ordered(spark):
    rng, depth = Random(1), 25
    strings = [
        rng.choices((0, 1, 2), k=length) for length in (1, 2, 3, 4, 299, 300, 301)
    ]
    strings += [
        [1] * 400,
        [0] * 30,
        [1, 2, 2**50] * 90,
        strings[-1],
        strings[-1][7:200],
    ]
    rows = [
        (block, pack_records(np.array([string])))
        for block, string in enumerate(strings)
    ]
    with suffix_ranks(
        create_small_df(spark, rows, "block long, symbols binary"), depth, 150
    ) as ranked_df:
        ranks = {
            row.block: unpack_records(row.symbols)[0].tolist()
            for row in ranked_df.collect()
        }
    suffixes = sorted(
        ((string[pos:] + [0] * depth)[:depth], ranks[block][pos])
        for block, string in enumerate(strings)
        for pos in range(len(string))
    )
    rank_groups = [
        [rank for _, rank in group] for _, group in groupby(suffixes, lambda s: s[0])
    ]
    assert all(
        lower[-1] < higher[0] for lower, higher in zip(rank_groups, rank_groups[1:])
    )


def test_long_repeats_match_brute_force(spark):
    passage, exact_width, too_short = (
        generate_text(200, 1),
        "x" + "0123456789" * 39 + "abcdefghi",
        generate_text(900, 2),
    )
    too_short = too_short.encode("ascii", "ignore").decode()[:399]
    long_text = generate_text(30_000, 3)
    split_text = generate_text(100, 4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(30 + i, 10 + i)} {passage} {generate_text(i, 50 + i)}"
            for i in range(12)
        ),
        *(
            f"{delimiter}{shared}{delimiter}"
            for delimiter in "<>"
            for shared in (exact_width, too_short)
        ),
        *(
            apply_random_edits(generate_text(400, 5), num_edits, num_edits)
            for num_edits in range(5)
        ),
        *(
            "q" * 400,
            "r" * 401,
            "ab" * 40_000,
            "é" + generate_text(120, 6) + "è" + generate_text(120, 6) + "é",
        ),
        *(split_text[:300], split_text[300:], split_text),
        *(long_text, long_text[1000:120_000], "ũ" + generate_text(120, 6)),
        generate_text(90, 7),
    ]
    docs_df = make_documents_df(
        spark, numbered(texts), clashing=["repeats", "bytes", "text_key", "row"]
    )
    repeats_df = find_repeats(docs_df, 400, task_symbols=50_000)
    assert repeats_df.columns == [
        "doc_id",
        "text",
        "bytes",
        "text_key",
        "row",
        "repeats",
    ]
    assert collect_results(repeats_df) == to_multiset(
        brute_force_repeated_spans(numbered(texts), 400)
    )


def test_dense_repeats_match_brute_force_in_small_and_large_groups(shuffling_spark):
    rng = Random(2)
    rows = [(i, "".join(rng.choices("abé", k=rng.randrange(120)))) for i in range(25)]
    repeats_df = find_repeats(
        make_documents_df(shuffling_spark, rows), 9, task_symbols=320, array_bytes=2500
    )
    assert collect_results(repeats_df) == to_multiset(
        brute_force_repeated_spans(rows, 9)
    )


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    # In UTF-8, é and ũ end with the same byte, and é and è begin with the same byte.
    rows = [
        (1, "1éshared1é1"),
        (2, "2ũshared1è2"),
        (3, None),
        (4, "untouched"),
        (5, "shared1"),
    ]
    result_df = remove_repeats(
        make_documents_df(spark, rows, clashing=["row", "repeats"]), width=7
    )
    expected = [(1, "1éé1"), (2, "2ũè2"), (3, None), (4, "untouched"), (5, "")]
    assert to_multiset(result_df) == to_multiset(
        (*row, "extra", "extra") for row in expected
    )


def test_empty_input_and_text_without_repeats(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []
    assert (
        find_repeats(make_documents_df(spark, [(1, generate_text(500, 1))]))
        .first()
        .repeats
        == []
    )
