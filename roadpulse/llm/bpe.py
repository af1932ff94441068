"""Byte-level BPE encoding and decoding of DataFrames with an existing vocabulary.

Lookup has two tiers. A minimal perfect hash resolves pre-tokens that are already in the
vocabulary. The rest are merged from a linked list of bytes, using a min-heap of pair ranks.
Encoding and decoding each take one pass with no shuffle; only the vocabulary is sent to executors.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from roadpulse.llm.batches import to_list_array, split_batches_by_bytes
from roadpulse.llm.columns import utf8_bytes
from roadpulse.llm.perfect_hash import PerfectHashTable
from roadpulse.llm.pretokens import SPLIT_PATTERN, split

_PRE_TOKEN_CACHE_SIZE = 1 << 18
_DECODE_BATCH_ROWS = 512


class BytePairCodec:
    """Byte-level BPE vocabulary in which each token's ID is also its merge rank."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = [
            tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)
        ]
        self._pattern = pattern
        self._whole = PerfectHashTable(ranks)
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        # Maps [left ID][right ID] to the merged ID. The last entry handles the sentinel ID -1.
        self._merges: list[dict[int, int]] = [{} for _ in range(len(self.tokens) + 1)]
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if token[:i] in ranks and token[i:] in ranks:
                    self._merges[ranks[token[:i]]][ranks[token[i:]]] = rank

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a driver-local file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encoder(self) -> Callable[[Sequence[str]], pa.ListArray]:
        """Return a function that encodes a batch of texts into lists of token IDs.

        It looks up each distinct pre-token once per batch and keeps results in a bounded LRU cache.
        """
        cached_packed_ids = lru_cache(_PRE_TOKEN_CACHE_SIZE)(self._packed_ids)

        def encode_texts(texts: Sequence[str]) -> pa.ListArray:
            pre_tokens, text_offsets = split(texts, self._pattern)
            dict_encoded = pre_tokens.dictionary_encode()
            packed = [
                *map(
                    cached_packed_ids,
                    dict_encoded.dictionary.to_numpy(zero_copy_only=False),
                )
            ]
            ids = np.frombuffer(b"".join(packed), np.int32)
            lengths = np.fromiter(map(len, packed), np.int64) // ids.itemsize
            id_lists = to_list_array(ids, lengths).take(dict_encoded.indices)
            return pa.ListArray.from_arrays(
                id_lists.offsets.take(text_offsets), id_lists.values
            )

        return encode_texts

    def _packed_ids(self, pre_token: bytes) -> bytes:
        token_id = self._whole.get(pre_token)
        return array(
            "i", self._merge(pre_token) if token_id is None else [token_id]
        ).tobytes()

    def _merge(self, pre_token: bytes) -> list[int]:
        """Repeatedly merge the lowest-ranked adjacent pair, breaking ties by leftmost position."""
        merges, size = self._merges, len(pre_token) + 1
        # ID -1 marks nodes removed by a merge, and the sentinel beyond both ends of the list.
        ids = [*map(self._byte_ids.__getitem__, pre_token), -1]
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        # Merge rank of each node with its successor. Heap entries that do not match are stale.
        ranks = [*map(dict.get, map(merges.__getitem__, ids), ids[1:]), None]
        heap = [rank * size + pos for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            token_id, pos = divmod(heappop(heap), size)
            if ranks[pos] != token_id:
                continue
            left, removed = prev_pos[pos], next_pos[pos]
            ids[pos], ids[removed], ranks[removed] = token_id, -1, None
            next_pos[pos] = right = next_pos[removed]
            prev_pos[right] = pos
            ranks[pos] = rank = merges[token_id].get(ids[right])
            if rank is not None:
                heappush(heap, rank * size + pos)
            ranks[left] = rank = merges[ids[left]].get(token_id)
            if rank is not None:
                heappush(heap, rank * size + left)
        return [token_id for token_id in ids if token_id >= 0]


def encode(
    docs: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full ``text``, returning the ``keep`` columns and ``token_ids``.

    Null or empty text produces no tokens. Invalid UTF-8 is decoded as U+FFFD. There are no special
    tokens. Other columns are dropped, and a ``token_ids`` column listed in ``keep`` is replaced.
    """
    passthrough_df = docs.select(*keep).drop("token_ids")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = codec.encoder()
        for batch in split_batches_by_bytes(batches, "token_ids"):
            texts = batch["token_ids"].to_pylist()
            id_lists = encode_texts([text.decode(errors="replace") for text in texts])
            yield batch.set_column(batch.num_columns - 1, "token_ids", id_lists)

    schema = StructType(
        [*passthrough_df.schema, StructField("token_ids", ArrayType(IntegerType()))]
    )
    texts_df = docs.select(
        *passthrough_df.columns, utf8_bytes("text").alias("token_ids")
    )
    return texts_df.mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing one.

    A list that is null or contains a null decodes to null. Out-of-vocabulary IDs raise an error.
    """
    input_df = encoded_df.drop("decoded")
    tokens = pa.array(codec.tokens, pa.binary())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
                chunk = batch.slice(start, _DECODE_BATCH_ROWS)
                ids = chunk["token_ids"]
                lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
                texts = pc.binary_join(
                    to_list_array(tokens.take(ids.flatten()), lengths), b""
                )
                yield chunk.append_column(
                    "decoded", pc.if_else(ids.is_valid(), texts, None)
                )

    schema = StructType([*input_df.schema, StructField("decoded", BinaryType())])
    return input_df.mapInArrow(decode_batches, schema)
