import re
from collections import Counter
from hashlib import sha256

import pytest

from roadpulse.llm.queries import repeated_passages
from roadpulse.llm.repeats import find_repeats, remove_repeated_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    numbered,
    generate_text,
)


def brute_force_remove_repeats(texts, ngram_size):
    raw_docs = [re.findall(rb"\s*\S+\s*", (text or "").encode()) for text in texts]
    normalized_docs = [[word.strip().lower() for word in doc] for doc in raw_docs]
    ngrams_by_doc = [
        [tuple(doc[i : i + ngram_size]) for i in range(len(doc) - ngram_size + 1)]
        for doc in normalized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for text, words, ngrams in zip(texts, raw_docs, ngrams_by_doc):
        repeated_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(ngram_size)
        }
        remainder = b"".join(
            word for i, word in enumerate(words) if i not in repeated_positions
        )
        yield remainder.decode() if repeated_positions else text


def test_repeated_ngram_removal_matches_brute_force(shuffling_spark):
    short_words = " ".join(map(str, range(50)))
    below_threshold = " ".join(f"longwinded{i}" for i in range(49))
    texts = [
        f"first {short_words} last",
        f"  {short_words.replace(' ', chr(10))}\tend é",
        f"before {below_threshold} after",
        f"earlier {below_threshold} later",
        f"{generate_text(70, 1)} between {generate_text(70, 1).upper()}",
        "echo " * 300,
        f"{generate_text(60_000, 2)} {generate_text(80, 3)}",
        f"{generate_text(80, 3)} {generate_text(80, 4)}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *numbered(texts),
        (None, generate_text(60, 5)),
        (None, generate_text(60, 5)),
    ]
    conflicting_columns = ["repeats", "text_key", "bytes", "row", "rest"]
    docs = make_documents_df(shuffling_spark, rows, clashing=conflicting_columns)
    actual = remove_repeated_words(docs, 50)
    expected = [*brute_force_remove_repeats([text for _, text in rows], 50)]
    assert (
        expected[:4] == ["first last", "end é", *texts[2:4]]
        and actual.dtypes == docs.dtypes
    )
    assert to_multiset(actual.select("doc_id", "text")) == to_multiset(
        zip((i for i, _ in rows), expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(make_documents_df(spark, [])).collect() == []


def test_rejects_zero_passage_length(spark):
    with pytest.raises(ValueError, match="one word"):
        remove_repeated_words(make_documents_df(spark, []), 0)


def test_report_counts_passages_with_many_words_but_few_bytes(spark, tmp_path):
    short_words, below_threshold = (
        " ".join(map(str, numbers)) for numbers in (range(51), range(100, 149))
    )
    long_words = " ".join(f"longwinded{i}" for i in range(60))
    # Each case is (doc_id, text, text remaining after byte-level deduplication, repeated word count).
    cases = [
        (1, f"first {short_words} last", f"first {short_words} last", 51),
        (2, f"{short_words} end", f"{short_words} end", 51),
        (3, f"before {below_threshold}", f"before {below_threshold}", 0),
        (3, f"{below_threshold} after", f"{below_threshold} after", 0),
        (4, None, "", 0),
        *[(None, long_words, "", 60)] * 2,
    ]
    make_documents_df(spark, [case[:2] for case in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def build_expected_row(doc_id, text, remaining_text, num_repeated_words):
        removed_bytes = len(text or "") - len(remaining_text)
        digest = sha256(remaining_text.encode()).hexdigest()
        return (
            doc_id,
            len(text or ""),
            removed_bytes,
            int(removed_bytes > 0),
            digest,
            num_repeated_words,
        )

    assert to_multiset(repeated_passages(spark, str(tmp_path))) == to_multiset(
        build_expected_row(*case) for case in cases
    )


def test_spans_exclude_unique_word_between_frequent_passages(shuffling_spark):
    rows = [
        (n, f"{generate_text(50, 1)} serial{n} {generate_text(55, 2)}")
        for n in range(20_000)
    ]
    docs = make_documents_df(shuffling_spark, rows, clashing=["repeated_words"])
    actual = find_repeats(docs, width=5000, words=50)
    assert actual.columns == ["doc_id", "text", "repeats", "repeated_words"]
    spans = actual.groupBy("repeats", "repeated_words").count().collect()
    assert spans == [([], [(0, 50), (51, 106)], len(rows))]
