"""Distributed suffix array construction, built on :mod:`~roadpulse.llm.difference_cover`.

Each row holds one string, called a *block*. Blocks that cannot match each other are sorted
independently. Otherwise every sort in the algorithm is global: records are range-partitioned by
sampled splitters, sorted within each range, and their ranks are shuffled back to the source block.
Records equal to a splitter all have the same key, so they are salted by block to avoid skew.

Prefixes of adjacent suffixes are compared by a 64-bit fingerprint, so no text is shuffled with them.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from roadpulse.llm.batches import iter_records, map_records, offsets, find_run_starts
from roadpulse.llm.difference_cover import (
    OFFSET,
    PREFIX,
    RANK_1,
    all_triples,
    group_by_remainder,
    encode_byte_triples,
    compare_adjacent_windows,
    joined,
    locate_suffixes,
    merged_places,
    reduced_depth,
    rank_suffixes,
    sample_triples,
    scatter_values,
    build_suffix_records,
    triple_places,
    build_window_records,
)
from roadpulse.llm.records import (
    search_splitters,
    pack_records,
    sort_keys,
    unpack_records,
)
from roadpulse.llm.scratch import stored

_SAMPLES_PER_RANGE = 32
_SYMBOL_BLOCK_SCHEMA = "block long, symbols binary"

# Builds the records for one block. The first field is the offset that the result is written to.
_RecordBuilder = Callable[[dict], np.ndarray]


def find_repeats_within_block(passages: list[bytes], width: int) -> np.ndarray:
    """Return the offsets of repeated ``width``-byte windows in one block's concatenated passages."""
    ranks = rank_suffixes(encode_byte_triples(joined(passages)), reduced_depth(width))
    windows = build_window_records(passages, ranks, width)
    return windows[OFFSET][compare_adjacent_windows(windows)[1]]


@contextmanager
def repeats_across(
    blocks: DataFrame, width: int, symbols_per_task: int
) -> Iterator[DataFrame]:
    """Find repeated ``width``-byte windows across all blocks using one global suffix array.

    ``blocks`` must be materialized and have ``block`` and ``passages`` columns. The result has
    ``block`` and packed ``offsets`` columns, and is only valid inside the ``with`` block.
    """

    def encode_blocks(block_rows: Iterator[dict]) -> Iterator[dict]:
        for block in block_rows:
            symbols = encode_byte_triples(joined(block["passages"]))
            yield {"block": block["block"], "symbols": pack_records(symbols[None])}

    def build_windows(block: dict) -> np.ndarray:
        return build_window_records(
            block["passages"], _unpack_symbols(block, "ranks"), width
        )

    triple_names = map_records(
        blocks, encode_blocks, _SYMBOL_BLOCK_SCHEMA, rows_at_once=1
    )
    with _with_sample_ranks(blocks, triple_names, width, symbols_per_task) as ranked:
        ranges = _range_partition_suffixes(ranked, build_windows, symbols_per_task)
        candidates = ranges.applyInArrow(
            _find_repeats_in_range, "block long, offsets binary, prefix long"
        )
        with stored(candidates) as candidates:
            prefix_count = F.count("*").over(Window.partitionBy("prefix"))
            boundary_rows = candidates.filter("prefix IS NOT NULL").withColumn(
                "twins", prefix_count
            )
            cross_range_repeats = boundary_rows.filter("twins > 1").drop("twins")
            yield candidates.filter("prefix IS NULL").union(cross_range_repeats).drop(
                "prefix"
            )


@contextmanager
def suffix_ranks(
    blocks: DataFrame, depth: int, symbols_per_task: int
) -> Iterator[DataFrame]:
    """Rank all suffixes of materialized rows of ``block`` and packed, non-negative ``symbols``.

    The result has the same schema, with each symbol replaced by the rank of the suffix that starts
    there, and is only valid inside the ``with`` block. Ranks are positive but not consecutive. The
    order of suffixes whose first ``depth`` symbols are equal after zero-padding is unspecified.
    Each task holds about ``symbols_per_task`` records at a time.
    """

    def build_suffixes(block: dict) -> np.ndarray:
        return build_suffix_records(
            _unpack_symbols(block, "symbols"), _unpack_symbols(block, "ranks")
        )

    if depth <= 3:
        yield _rank_triples(blocks, all_triples, symbols_per_task)
        return
    triple_names = _rank_triples(blocks, sample_triples, symbols_per_task)
    with _with_sample_ranks(blocks, triple_names, depth, symbols_per_task) as ranked:
        yield _collect_ranks_by_block(
            _range_partition_suffixes(ranked, build_suffixes, symbols_per_task),
            merged_places,
        )


@contextmanager
def _with_sample_ranks(
    blocks: DataFrame, triple_names: DataFrame, depth: int, symbols_per_task: int
) -> Iterator[DataFrame]:
    """Recursively rank the reduced string and join the result to ``blocks`` as ``ranks``.

    Intermediate data from deeper recursion levels is released once the join is materialized.
    """
    with ExitStack() as stack:
        with (
            stored(triple_names) as reduced,
            suffix_ranks(reduced, reduced_depth(depth), symbols_per_task) as ranks,
        ):
            blocks_with_ranks = blocks.join(
                ranks.withColumnRenamed("symbols", "ranks"), "block"
            )
            ranked = stack.enter_context(stored(blocks_with_ranks))
        yield ranked


def _unpack_symbols(block: dict, column: str) -> np.ndarray:
    return unpack_records(block[column])[0]


def _rank_triples(
    blocks: DataFrame, extract_triples: Callable, symbols_per_task: int
) -> DataFrame:
    def build_triples(block: dict) -> np.ndarray:
        return extract_triples(_unpack_symbols(block, "symbols"))

    splitters = _sample_splitters(blocks, build_triples, [1, 2, 3], symbols_per_task)
    ranges = _range_partition(
        blocks,
        build_triples,
        lambda records: search_splitters(records[1:], splitters[1:]),
    )
    return _collect_ranks_by_block(ranges, triple_places)


def _range_partition_suffixes(
    blocks: DataFrame, build_suffixes: _RecordBuilder, symbols_per_task: int
) -> GroupedData:
    def build_mod1_suffixes(block: dict) -> np.ndarray:
        suffixes = build_suffixes(block)
        return suffixes.take(group_by_remainder(suffixes)[1], axis=1)

    splitters = _sample_splitters(
        blocks, build_mod1_suffixes, [RANK_1], symbols_per_task // 3
    )
    return _range_partition(
        blocks, build_suffixes, lambda suffixes: locate_suffixes(suffixes, splitters)
    )


def _sample_splitters(
    blocks: DataFrame,
    build_records: _RecordBuilder,
    sort_fields: list[int],
    spacing: int,
) -> np.ndarray:
    """Sample splitters that are about ``spacing`` records apart when sorted by ``sort_fields``."""
    sample_rate = _SAMPLES_PER_RANGE / max(spacing, _SAMPLES_PER_RANGE)

    def sample_records(block_rows: Iterator[dict]) -> Iterator[dict]:
        for block in block_rows:
            records = build_records(block)
            rng = np.random.default_rng(block["block"])
            count = records.shape[1]
            yield {
                "records": pack_records(
                    records[:, rng.choice(count, rng.binomial(count, sample_rate))]
                )
            }

    sampled_rows = map_records(
        blocks, sample_records, "records binary", rows_at_once=1
    ).collect()
    sample = np.hstack([unpack_records(row.records) for row in sampled_rows])
    return sample[
        :,
        np.argsort(sort_keys(sample[sort_fields]))[
            _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
        ],
    ]


def _range_partition(
    blocks: DataFrame, build_records: _RecordBuilder, locate_records: Callable
) -> GroupedData:
    """Shuffle records into key ranges, packed as one row per block and range.

    ``locate_records`` returns two counts per record: the splitters less than it, and the splitters
    less than or equal to it.
    """

    def split_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_records(batches):
            records = build_records(block)
            if records.size:
                yield _pieces(block["block"], records, *locate_records(records))

    pieces = blocks.mapInArrow(
        split_by_range, "key_range long, salt long, block long, records binary"
    )
    return pieces.groupBy("key_range", "salt")


def _pieces(
    block_id: int, records: np.ndarray, lower_bound: np.ndarray, upper_bound: np.ndarray
) -> pa.RecordBatch:
    range_ids = lower_bound + upper_bound
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max())), kind="stable"
    )
    run_starts = find_run_starts(range_ids[order])
    first_indices = order[run_starts]
    return pa.record_batch(
        {
            "key_range": range_ids[first_indices],
            "salt": np.where(
                lower_bound[first_indices] < upper_bound[first_indices], block_id, -1
            ),
            "block": np.full(len(run_starts), block_id),
            "records": [
                pack_records(records.take(indices, axis=1))
                for indices in np.split(order, run_starts[1:])
            ],
        }
    )


def _concat_pieces(pieces: pa.Table) -> tuple[np.ndarray, list[slice]]:
    """Return the concatenated records of all pieces and the slice that each piece occupies."""
    arrays = [unpack_records(piece.as_py()) for piece in pieces["records"]]
    bounds = offsets([array.shape[1] for array in arrays])
    return np.hstack(arrays), [slice(start, stop) for start, stop in pairwise(bounds)]


def _collect_ranks_by_block(
    ranges: GroupedData, rank_locally: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Rank records by key range and position within it, then assemble each block's rank array."""

    def rank_range(pieces: pa.Table) -> pa.Table:
        records, slices = _concat_pieces(pieces)
        ranks = (pieces["key_range"][0].as_py() << 32) + rank_locally(records) + 1
        packed_ranks = [
            pack_records(np.vstack([records[OFFSET, span], ranks[span]]))
            for span in slices
        ]
        return pa.table({"block": pieces["block"], "records": packed_ranks})

    def assemble_block(ranked_pieces: pa.Table) -> pa.Table:
        block_ranks = scatter_values(*_concat_pieces(ranked_pieces)[0])
        return pa.table(
            {
                "block": ranked_pieces["block"][:1],
                "symbols": [pack_records(block_ranks[None])],
            }
        )

    by_block = ranges.applyInArrow(rank_range, "block long, records binary").groupBy(
        "block"
    )
    return by_block.applyInArrow(assemble_block, _SYMBOL_BLOCK_SCHEMA)


def _find_repeats_in_range(pieces: pa.Table) -> pa.Table:
    """Return the offsets of suffixes in one key range whose prefix matches an adjacent suffix.

    The first and last suffix also have a neighbour in another range, so they are emitted with
    their ``prefix`` fingerprint to be compared across ranges.
    """
    suffixes, slices = _concat_pieces(pieces)
    order, is_repeated = compare_adjacent_windows(suffixes)
    rows = []
    for block_id, span in zip(pieces["block"].to_pylist(), slices):
        rows.append(
            (block_id, pack_records(suffixes[:1, span][:, is_repeated[span]]), None)
        )
        for boundary in {int(order[0]), int(order[-1])}:
            if span.start <= boundary < span.stop:
                rows.append(
                    (
                        block_id,
                        pack_records(suffixes[:1, [boundary]]),
                        int(suffixes[PREFIX, boundary]),
                    )
                )
    return pa.table([*map(pa.array, zip(*rows))], names=["block", "offsets", "prefix"])
