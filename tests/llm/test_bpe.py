import hashlib
from itertools import compress, product

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm import queries
from roadpulse.llm.bpe import BytePairCodec, decode, encode
from roadpulse.llm.perfect_hash import PerfectHashTable
from roadpulse.llm.pretokens import SPLIT_PATTERN, split
from roadpulse.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    numbered,
    generate_text,
)

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
CONTRACTION_TEXTS = st.lists(
    st.sampled_from(["'", " ", *"s t re ve m ll d".split()])
).map("".join)


@pytest.fixture(scope="module")
def expected_ids(codec):
    ranks = {token: rank for rank, token in enumerate(codec.tokens)}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@settings(deadline=None)
@given(st.sets(st.binary(max_size=6), max_size=60), st.binary(min_size=7))
def test_hash_is_minimal_and_perfect(keys, missing_key):
    entries = {key: index for index, key in enumerate(keys)}
    table = PerfectHashTable(entries)
    assert sorted(map(table.slot, keys)) == list(range(len(keys)))
    assert {key: table.get(key) for key in keys} == entries and table.get(
        missing_key
    ) is None


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text() | st.text("ab 's\n\t1é\x1c\x85\xa0\u2028") | CONTRACTION_TEXTS,
        max_size=5,
    )
)
def test_encoding_matches_tiktoken(codec, expected_ids, texts):
    assert codec.encoder()(texts).to_pylist() == [*map(expected_ids, texts)]


def test_split_matches_regex_on_all_short_texts():
    texts = [
        "".join(text)
        for size in range(6)
        for text in product("' \n1!slre", repeat=size)
    ]
    (pretokens, starts), (matches, match_starts) = split(texts), split(
        texts, f"(?:{SPLIT_PATTERN})"
    )
    assert (
        pretokens.cast(matches.type).equals(matches)
        and starts.tolist() == match_starts.tolist()
    )


@pytest.mark.parametrize(
    ("kind", "example"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken(kind, example):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    options = {
        "pat_str": kind,
        "mergeable_ranks": SINGLE_BYTE_VOCAB,
        "special_tokens": {},
    }
    matched = tiktoken.Encoding("test", **options).encode_ordinary("".join(characters))
    _, starts = split([example + character for character in characters])
    assert (
        "".join(compress(characters, np.diff(starts) == 1)) == bytes(matched).decode()
    )


def test_supports_custom_split_pattern():
    codec = BytePairCodec(SINGLE_BYTE_VOCAB | {b"12": 256}, r"(\d)\d?|\D")
    assert codec.encoder()(["112", "", "12x"]).to_pylist() == [
        [49, 49, 50],
        [],
        [256, 120],
    ]


def test_pretoken_in_vocab_is_one_token_even_if_unreachable_by_merges():
    encoder = BytePairCodec(SINGLE_BYTE_VOCAB | {b"abc": 256, b"zz": 257}).encoder()
    assert encoder(["abc", "abczzz"]).to_pylist() == [[256], [97, 98, 99, 257, 122]]


def test_vocab_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_edge_case_rows_round_trip(spark, codec, expected_ids):
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            "ab" * 50_000,
            " " * 5000 + "x",
            generate_text(400_000, 1),
            "last",
        ]
    )
    docs = make_documents_df(spark, rows, clashing=["token_ids", "decoded"])
    actual = decode(encode(docs, codec, keep=docs.columns), codec).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)
    for _, text, token_ids, decoded in actual:
        assert (
            token_ids == expected_ids(text or "") and decoded == (text or "").encode()
        )
    assert decode(encode(make_documents_df(spark, []), codec), codec).collect() == []


def test_null_ids_decode_to_null(spark, codec):
    encoded = create_small_df(
        spark, [(None,), ([1, None],), ([],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode(encoded, codec).collect()] == [
        None,
        None,
        b"",
    ]


def test_query_returns_digests_of_token_ids_and_bytes(spark, small_fleet, expected_ids):
    def build_expected_row(doc):
        ids = expected_ids(doc.text)
        parts = (",".join(map(str, ids)), doc.text)
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in parts),
        )

    docs = queries.read_table(spark, small_fleet, "documents").collect()
    assert to_multiset(queries.encode_documents(spark, small_fleet)) == to_multiset(
        map(build_expected_row, docs)
    )
