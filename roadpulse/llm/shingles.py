"""Word shingle sets, represented as sorted arrays of 64-bit hashes."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from roadpulse.llm.batches import (
    to_list_array,
    split_batches_by_bytes,
    split_lowercase_words,
    offsets,
    find_run_starts,
)

_ODD_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def with_shingles(
    df: DataFrame,
    ngram_size: int,
    prefix_length: Callable[[int], int] = lambda size: size,
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, digest (``set_key``) and ``tokens``.

    The set holds the distinct word n-grams of length ``ngram_size``, after ASCII lowercasing, and
    ``tokens`` is its first ``prefix_length(size)`` hashes. A text with fewer than ``ngram_size``
    words is a single shingle, and a text that is null or has no words has none.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            shingle_sets = build_shingle_sets(batch["text"], ngram_size)
            prefixes = [tokens[: prefix_length(len(tokens))] for tokens in shingle_sets]
            yield (
                batch.drop_columns("text")
                .append_column("size", pa.array(map(len, shingle_sets), pa.int64()))
                .append_column(
                    "set_key", pa.array(map(xxh3_128_digest, shingle_sets), pa.binary())
                )
                .append_column(
                    "tokens",
                    to_list_array(np.concatenate(prefixes), [*map(len, prefixes)]),
                )
            )

    shingle_schema = "size long, set_key binary, tokens array<long>"
    return df.mapInArrow(
        shingle_batches, f"{df.drop('text').schema.toDDL()}, {shingle_schema}"
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words in order, and each text's word count."""
    words, counts = split_lowercase_words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    dictionary_hashes = map(
        xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(dictionary_hashes, np.uint64)[encoded.indices.to_numpy()], counts


def build_shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    hashes, counts = hash_words(texts)
    ngram_hashes = _hash_ngrams(hashes, ngram_size)

    shingle_sets = []
    for start, stop in pairwise(offsets(counts).tolist()):
        if stop - start >= ngram_size:
            tokens = np.sort(ngram_hashes[start : stop - ngram_size + 1])
            shingle_sets.append(tokens[find_run_starts(tokens)])
        else:
            shingle_sets.append(_hash_ngrams(hashes[start:stop], max(stop - start, 1)))
    return shingle_sets


def _hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` word hashes into one n-gram hash."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), dtype=np.uint64)
    for offset in range(width):
        combined = (
            combined + hashes[offset : offset + len(combined)]
        ) * _ODD_MULTIPLIER
        combined ^= combined >> np.uint64(29)
    return combined.view(np.int64)
