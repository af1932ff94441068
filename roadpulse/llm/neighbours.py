"""Maximum inner product search with randomly rotated one-bit codes (RaBitQ: Gao and Long, 2024).

A vector's code is the signs of its coordinates after a random rotation. With two scalars, the
code gives an unbiased estimate of any inner product and a bound on its error. Exact products are
computed only for vectors whose upper bound reaches a query's current top-k threshold.

No training is needed. Queries and index are cogrouped in tiles of bounded size, and neither is
broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.batches import find_run_starts
from roadpulse.llm.scratch import materialize

_MIN_BITS = 256
# Maximum elements per array in a task: one side of a tile, or one reranking batch.
_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class Quantizer:
    """A random rotation into ``bits`` dimensions, which any task can rebuild from the seed."""

    dimensions: int
    bits: int
    seed: int

    def rotation(self) -> np.ndarray:
        gaussian = np.random.default_rng(self.seed).standard_normal(
            (self.bits, self.dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        return (q * np.sign(np.diag(r))).T.astype(np.float32)

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Convert vectors to a float64 matrix, zero-padded or truncated to the index dimensions."""
        lengths = vectors.value_lengths().to_numpy()
        padded = np.zeros((len(vectors), max(self.dimensions, lengths.max(initial=0))))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return padded[:, : self.dimensions]


@dataclass(frozen=True)
class QuantizedIndex:
    """An index with columns ``vec_id``, ``embedding``, packed ``code``, ``norm``, ``alignment``."""

    rows: DataFrame
    quantizer: Quantizer
    size: int


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by ``vec_id``, keeping the minimum ``embedding``.

    Embeddings are compared in array order. A row is invalid if its id is null, or if its vector is
    null, empty, all zeros, or has a null or non-finite component. Other columns are ignored.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        is_finite
        & F.exists("embedding", lambda x: x != 0)
        & F.col("vec_id").isNotNull()
    )
    by_id = vectors_df.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min("embedding").alias("embedding"))


def build_index(
    vectors_df: DataFrame, bits: int = _MIN_BITS, seed: int = 0
) -> QuantizedIndex:
    """Quantize the vectors that pass :func:`filter_valid_vectors` into an index.

    Codes have at least ``bits`` bits, and at least one per dimension. Shorter vectors are
    zero-padded. More bits tighten the error bounds.
    """
    valid_df = filter_valid_vectors(vectors_df)
    size, dimensions = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dimensions = dimensions or 1
    quantizer = Quantizer(dimensions, -(-max(bits, dimensions) // 8) * 8, seed)
    schema = f"{valid_df.schema.toDDL()}, code binary, norm double, alignment double"
    encoded_df = valid_df.mapInArrow(partial(_add_codes, quantizer=quantizer), schema)
    return QuantizedIndex(materialize(encoded_df, "bit-index"), quantizer, size)


def search(
    index: QuantizedIndex,
    queries_df: DataFrame,
    k: int,
    confidence: float = 3.0,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are cleaned with :func:`filter_valid_vectors`, and self-matches by id are excluded. The
    score is the exact inner product in double precision, and ties go to the smaller id. A query
    with fewer than ``k`` candidates returns all of them, and one with none returns no rows.

    ``confidence`` is the width of the error bound in standard deviations: at 3, a true neighbour
    is missed about once in a thousand at worst. Infinity reranks everything, which is brute force.
    """
    quantizer = index.quantizer
    tile_rows = tile_rows or max(_MAX_MATRIX_CELLS // quantizer.bits, 1)
    queries_df = filter_valid_vectors(queries_df)
    index_blocks, query_blocks = (
        n // tile_rows + 1 for n in (index.size, queries_df.count())
    )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def group_by_tile(df: DataFrame, index_block: Column, query_block: Column):
        df = df.select(
            "*", index_block.alias("index_block"), query_block.alias("query_block")
        )
        return df.groupBy("index_block", "query_block")

    def search_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, index_table, quantizer, k, confidence)

    scored_df = (
        group_by_tile(
            queries_df, explode_blocks(index_blocks), hash_to_block(query_blocks)
        )
        .cogroup(
            group_by_tile(
                index.rows, hash_to_block(index_blocks), explode_blocks(query_blocks)
            )
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def recall(results_df: DataFrame, ground_truth_df: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours in the results, or 1 if there are none."""
    hits_df = results_df.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined_df = ground_truth_df.join(hits_df, ["query_id", "vec_id"], "left")
    hit_count, total_count = joined_df.agg(F.count("hit"), F.count("*")).first()
    return hit_count / total_count if total_count else 1.0


def _normalize_and_rotate(
    rows: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's rotated unit vector and its L2 norm."""
    norms = np.maximum(np.hypot.reduce(rows, axis=1, initial=0.0), np.finfo(float).tiny)
    return (rows / norms[:, None]).astype(np.float32) @ rotation, norms


def _add_codes(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[pa.RecordBatch]:
    rotation = quantizer.rotation()
    for batch in batches:
        directions, norms = _normalize_and_rotate(
            quantizer.matrix(batch["embedding"]), rotation
        )
        codes = pa.array(map(bytes, np.packbits(directions > 0, axis=1)), pa.binary())
        # Cosine similarity between each rotated vector and its quantized sign vector.
        alignments = np.abs(directions).sum(axis=1, dtype=float) / np.sqrt(
            quantizer.bits
        )
        column_names = [*batch.schema.names, "code", "norm", "alignment"]
        yield pa.record_batch(
            [*batch.columns, codes, norms, alignments], names=column_names
        )


def _search_tile(
    query_table: pa.Table,
    index_table: pa.Table,
    quantizer: Quantizer,
    k: int,
    confidence: float,
) -> pa.Table:
    """Return the top ``k`` matches in one index block for each query in one query block."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if query_table.num_rows and index_table.num_rows:
        block = _IndexBlock(index_table, quantizer, confidence)
        batch_size = max(_MAX_MATRIX_CELLS // index_table.num_rows, 1)
        for batch in query_table.combine_chunks().to_batches(batch_size):
            queries = quantizer.matrix(batch["embedding"])
            results.append(block.best(batch["vec_id"].to_numpy(), queries, k))
    return pa.table(
        [*map(np.concatenate, zip(*results))], names=["query_id", "vec_id", "score"]
    )


class _IndexBlock:
    """One block of the index, unpacked into arrays for matrix multiplication."""

    def __init__(
        self, index_table: pa.Table, quantizer: Quantizer, confidence: float
    ) -> None:
        self._rotation = quantizer.rotation()
        self._ids = index_table["vec_id"].to_numpy()
        self._vectors = quantizer.matrix(index_table["embedding"].combine_chunks())
        codes = np.frombuffer(b"".join(index_table["code"].to_pylist()), np.uint8)
        self._signs = (
            np.unpackbits(codes).reshape(-1, quantizer.bits).astype(np.float32) * 2 - 1
        )
        norms = index_table["norm"].to_numpy()
        alignments = index_table["alignment"].to_numpy()
        self._scales = norms / (alignments * np.sqrt(quantizer.bits))
        tangents = np.sqrt(np.maximum(alignments**-2 - 1, np.finfo(np.float32).eps))
        self._margins = confidence * norms * tangents / np.sqrt(quantizer.bits - 1)

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        directions, norms = _normalize_and_rotate(queries, self._rotation)
        estimates = (directions @ self._signs.T) * self._scales

        # The top k + 1 estimates include at least k ids other than the query's own, so their
        # minimum exact score is a lower bound on the k-th best score.
        shortlist_size = min(k + 1, len(self._ids))
        shortlist = np.argpartition(estimates, -shortlist_size, axis=1)[
            :, -shortlist_size:
        ]
        query_idx = np.repeat(np.arange(len(queries)), shortlist_size)
        thresholds = (
            self._exact(queries, query_idx, shortlist.ravel())
            .reshape(-1, shortlist_size)
            .min(axis=1)
        )

        is_candidate = estimates + self._margins >= (thresholds / norms)[:, None]
        is_candidate[query_idx, shortlist.ravel()] = True
        query_idx, candidate_idx = np.nonzero(
            is_candidate & (query_ids[:, None] != self._ids)
        )
        scores = self._exact(queries, query_idx, candidate_idx)
        order = np.lexsort((self._ids[candidate_idx], -scores, query_idx))
        run_starts = find_run_starts(query_idx)
        ranks = np.arange(len(query_idx)) - np.repeat(
            run_starts, np.diff(run_starts, append=len(query_idx))
        )
        top_k = order[ranks < k]
        return (
            query_ids[query_idx[top_k]],
            self._ids[candidate_idx[top_k]],
            scores[top_k],
        )

    def _exact(
        self, queries: np.ndarray, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        """Compute the exact inner product of each (query, candidate) pair.

        Each pair is summed independently, so identical vectors tie exactly.
        """
        scores = np.empty(len(query_idx))
        batch_size = max(_MAX_MATRIX_CELLS // queries.shape[1], 1)
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (
                queries[query_idx[batch]] * self._vectors[candidate_idx[batch]]
            ).sum(axis=1)
        return scores
