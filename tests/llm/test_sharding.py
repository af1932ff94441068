import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import queries
from roadpulse.llm.sharding import assign_shards, shuffled_position, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    numbered,
    generate_text,
)

ROWS = numbered([*EDGE_CASE_TEXTS, generate_text(100_000, 1), *["same"] * 40])


def get_shuffled_ids(spark, count, seed):
    shuffled_df = spark.range(count).select(shuffled_position(F.col("id"), count, seed))
    return [row[0] for row in shuffled_df.collect()]


def assert_balanced_and_gapless(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) == set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        max(map(len, slots_by_shard.values())) - min(map(len, slots_by_shard.values()))
        <= 1
    )


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 10_001])
def test_positions_are_a_permutation(spark, count):
    assert sorted(get_shuffled_ids(spark, count, seed=3)) == list(range(count))


def test_shuffle_separates_adjacent_ids_and_depends_on_seed(spark):
    seed1_ids = get_shuffled_ids(spark, 5000, seed=1)
    seed2_ids = get_shuffled_ids(spark, 5000, seed=2)
    assert (
        1500 < sum(abs(a - b) for a, b in zip(seed1_ids, seed1_ids[1:])) / 4999 < 1830
    )
    assert sum(a == b for a, b in zip(seed1_ids, seed2_ids)) < 10


def test_positions_stay_distinct_and_in_range_for_a_trillion_rows(spark):
    count = 10**12 + 1
    tail_df = spark.range(count - 2000, count).select(
        shuffled_position(F.col("id"), count, 0)
    )
    positions = {row[0] for row in tail_df.collect()}
    assert len(positions) == 2000 and 0 <= min(positions) and max(positions) < count


def test_edge_case_shard_assignment_is_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, ROWS, clashing=["shard", "row", "content", "_part", "a.b"]
    )
    sharded_df = assign_shards(docs_df, shards=5)
    assert (
        sharded_df.columns
        == "doc_id text row content _part a.b row_no shard slot".split()
    )
    assert to_multiset(sharded_df.select("doc_id", "text")) == to_multiset(ROWS)
    assert_balanced_and_gapless(sharded_df.collect(), 5)
    assert to_multiset(sharded_df) == to_multiset(
        assign_shards(docs_df.orderBy(F.desc("text")), shards=5)
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), shards=4).collect() == []


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, ROWS), shards=2), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for path in files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ]
    assert slots == list(range(len(ROWS) // 2))


def test_shard_documents_query_returns_every_document(spark, small_fleet):
    docs = queries.read_table(spark, small_fleet, "documents").collect()
    sharded_df = queries.shard_documents(spark, small_fleet)
    expected = [
        (d.doc_id, len(d.text.encode()) + 1, zlib.crc32(d.text.encode())) for d in docs
    ]
    assert to_multiset(
        sharded_df.select("doc_id", "size", "text_crc32")
    ) == to_multiset(expected)
    assert_balanced_and_gapless(sharded_df.collect(), 8)
