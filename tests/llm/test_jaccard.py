from contextlib import ExitStack
from itertools import combinations
from random import Random

import pytest

from roadpulse.llm import jaccard
from roadpulse.llm.components import connected_components
from roadpulse.llm.jaccard import SimilarityConfig
from roadpulse.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    apply_random_edits,
    split_lowercase_words,
    numbered,
    generate_text,
)


def get_shingles(text, width):
    words = split_lowercase_words(text)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def links(shingle_sets, threshold_percent):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            yield i, j, len(left & right) / len(left | right)


def brute_force_clusters(rows, config):
    shingle_sets = [get_shingles(text, config.words) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j, _ in links(shingle_sets, config.percent):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = (
            i
            for (i, _), other_label in zip(rows, labels)
            if other_label == label and i is not None
        )
        yield doc_id, len(shingles), min(member_ids, default=None)


def generate_near_threshold_rows(seed):
    """Generate rows from a tiny vocabulary, so few shingles are rare and many pairs are at the threshold."""
    rng = Random(seed)
    samples = {
        tuple(sorted(rng.sample(range(14), rng.randint(1, 9)))) for _ in range(150)
    }
    return [(i, " ".join(map(str, words))) for i, words in enumerate(sorted(samples))]


def test_clusters_match_brute_force(spark):
    distinct_words = [f"w{i}" for i in range(400)]
    chain = [
        " ".join(distinct_words[start : start + 200]) for start in range(0, 200, 8)
    ]
    lengths = [("a", 102), ("a", 92), ("b", 102), ("b", 91)]
    at_threshold = [
        " ".join(f"{prefix}{n}" for n in range(length)) for prefix, length in lengths
    ]
    long_text = generate_text(40_000, 1)
    common_prefix = generate_text(60, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *Random(1).sample(chain, len(chain)),
        *at_threshold,
        *(
            apply_random_edits(generate_text(200, 3), seed % 7, seed)
            for seed in range(60)
        ),
        *(f"{common_prefix} {generate_text(seed, 100 + seed)}" for seed in range(30)),
        *(
            long_text,
            apply_random_edits(long_text, 300, 1),
            common_prefix.upper(),
            "É",
            "é",
        ),
    ]
    rows = numbered(texts)
    config = SimilarityConfig(words=3, percent=90)
    docs = make_documents_df(
        spark, rows, clashing=["size", "tokens", "component_id", "row_key"]
    )
    assert to_multiset(jaccard.cluster_similar_documents(docs, config)) == to_multiset(
        brute_force_clusters(rows, config)
    )


def test_finds_all_near_threshold_pairs_without_broadcast(shuffling_spark):
    rows = generate_near_threshold_rows(1)
    config = SimilarityConfig(words=1, percent=75)
    docs = make_documents_df(shuffling_spark, rows)
    assert to_multiset(jaccard.cluster_similar_documents(docs, config)) == to_multiset(
        brute_force_clusters(rows, config)
    )
    expected = links([get_shingles(text, 1) for _, text in rows], 75)
    assert to_multiset(jaccard.find_similar_pairs(docs, config)) == to_multiset(
        expected
    )


def test_near_duplicate_cluster_needs_few_verifications_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = jaccard._GroupedSimilarityJoin.verify
    monkeypatch.setattr(
        jaccard._GroupedSimilarityJoin,
        "verify",
        lambda join, pairs: pair_counts.append(pairs.count())
        or original_verify(join, pairs),
    )
    docs = make_documents_df(
        spark,
        [(i, apply_random_edits(generate_text(200, 1), 1, i)) for i in range(1500)],
    )
    assert {
        row.component_id for row in jaccard.cluster_similar_documents(docs).collect()
    } == {0}
    assert sum(pair_counts) < 10 * 1500


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(300, 1)
    unique_text = generate_text(300, 2)
    null_id_text = generate_text(300, 3)
    rows = [
        (4, text),
        (2, apply_random_edits(text, 2, 1)),
        (2, apply_random_edits(text, 2, 1)),
        (None, text),
        (2, unique_text),
    ]
    rows += [(None, null_id_text), (None, null_id_text), (7, None), (8, ""), (9, "")]
    deduplicated = jaccard.drop_near_duplicates(
        make_documents_df(spark, rows, clashing=["stays", "row"])
    )
    expected = [
        rows[1],
        (2, unique_text),
        (None, null_id_text),
        (7, None),
        (8, ""),
        (9, ""),
    ]
    assert to_multiset(deduplicated) == to_multiset(
        (*row, "extra", "extra") for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard.cluster_similar_documents(make_documents_df(spark, [])).collect() == []
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 130)),
        (7, 7),
        (200, 200),
    ]
    with ExitStack() as stack:
        roots = to_multiset(
            connected_components(create_small_df(spark, edges, "a long, b long"), stack)
        )
    expected = [
        *((n, 0) for n in range(1, 40)),
        *((n, 100) for n in (*range(101, 130), 150)),
    ]
    assert roots == to_multiset(expected)
