"""Deterministic shuffling into shards, using a Feistel permutation of global row numbers.

A row's position depends only on its row number, the row count and the seed, so a data loader can
compute it without a lookup table. Only built-in Spark expressions are used.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.columns import bind_once, pack_row, integer_divide
from roadpulse.operators.numbering import with_row_numbers

_FEISTEL_ROUNDS = 8


def shuffled_position(row_index: Column, row_count: int, seed: int) -> Column:
    """Map ``row_index`` to its position in a seeded permutation of ``range(row_count)``.

    The Feistel network permutes the cells of a near-square grid just large enough for
    ``row_count``. Out-of-range results are permuted again until they are in range (cycle walking).
    Each padding cell is visited at most once, which gives an exact bound on the iterations.
    """
    height = isqrt(max(row_count - 1, 0)) + 1
    width = max(-(-row_count // height), 1)
    padding_cells = max(height * width - row_count, 1)

    def feistel_round(cell: Column, round_number: Column) -> Column:
        left = integer_divide(cell, width)
        right = cell % width
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), round_number, right), F.lit(height)
        )
        return right * height + (left + round_hash) % height

    def permute(cell: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), cell, feistel_round
        )

    def cycle_walk(cell: Column) -> Column:
        steps = F.array_repeat(cell, padding_cells)
        return F.aggregate(
            steps,
            cell,
            lambda pos, _: F.when(pos < row_count, pos).otherwise(permute(pos)),
        )

    permuted = permute(row_index.cast("long"))
    return bind_once(
        permuted,
        lambda cell: F.when(cell < row_count, cell).otherwise(cycle_walk(cell)),
    )


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``row_no``, ``shard`` and ``slot``, overwriting existing columns with those names.

    Rows are numbered from 0 by ``order_by``, nulls last, with ties broken by a content hash. The
    result is therefore independent of input partitioning, and duplicate rows get distinct
    positions. Shard sizes differ by at most one row, and each shard's slots are contiguous from 0.
    Empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    sort_keys = [F.col(name).alias(f"key_{i}") for i, name in enumerate(order_by)]
    keyed = df.select(pack_row(df, without=("row_no", "shard", "slot")), *sort_keys)
    keyed = keyed.withColumn("content", F.xxhash64(F.col("row").cast("string")))
    numbered, row_count = with_row_numbers(keyed, keyed.columns[1:])
    row_index = F.col("row_no") - 1
    positioned = numbered.withColumn(
        "position", shuffled_position(row_index, row_count, seed)
    )
    return positioned.select(
        "row.*",
        row_index.alias("row_no"),
        (F.col("position") % shards).cast("int").alias("shard"),
        integer_divide(F.col("position"), shards).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``. Reading a shard's files by name gives ``slot`` order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
