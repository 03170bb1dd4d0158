import zlib
from bisect import bisect_left
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabstar.llm import sharding, tables
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_rows,
    with_conflicting_columns,
)


def get_shard_sizes(assignments):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in sorted(slots_by_shard)]


def assign_shards_by_id(spark, row_count, **options):
    df = spark.range(row_count).selectExpr("id AS doc_id", "xxhash64(id) >>> 2 AS at")
    return sharding.assign_shards(df, F.col("doc_id"), **options).collect()


def test_assignment_skips_only_full_shards_on_hash_ring(spark):
    virtual_nodes_df = spark.range(12).selectExpr(
        "int(id % 4) AS shard", "int(id div 4 + 1) AS node"
    )
    ring = sorted(
        virtual_nodes_df.selectExpr("xxhash64(shard, node) >>> 2", "shard").collect()
    )
    assignments = assign_shards_by_id(
        spark, 800, shards=4, slack=0.125, virtual_nodes=3
    )
    shard_sizes = get_shard_sizes(assignments)
    overflow_count = 0
    assert max(shard_sizes) == 225
    for row in assignments:
        start = bisect_left(ring, (row.at,))
        probe_order = [shard for _, shard in ring[start:] + ring[:start]]
        skipped_shards = probe_order[: probe_order.index(row.shard)]
        assert all(shard_sizes[shard] == 225 for shard in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert overflow_count > 0


def test_adding_shard_causes_near_minimal_reassignment(spark):
    before, after = (
        {
            row.doc_id: row.shard
            for row in assign_shards_by_id(spark, 9000, shards=num_shards, slack=0.03)
        }
        for num_shards in (8, 9)
    )
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 1.3 * 9000 / 9


def test_shard_sizes_differ_by_at_most_one_with_hot_key_and_edge_cases(spark):
    rows = [
        *[(1, "hot")] * 100,
        *((doc_id, str(doc_id)) for doc_id in range(60)),
        *edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assignments = sharding.assign_shards(docs_df, F.col("text"), shards=4).collect()
    assert get_shard_sizes(assignments) == [43, 43, 43, 42]
    assert sorted_tuples(row[:2] for row in assignments) == sorted_tuples(rows)
    assert {row.row_id for row in assignments} == {"theirs"}


def test_corpus_query_balances_shards_and_colocates_duplicate_texts(
    spark, small_extract
):
    docs = tables.documents(spark, small_extract).collect()
    encoded_docs = [(doc.doc_id, doc.text.encode()) for doc in docs]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in encoded_docs
    ]
    assignments = sharding.balanced_shards(spark, small_extract).collect()
    assert sorted_tuples(row[:4] for row in assignments) == sorted_tuples(expected)
    assert get_shard_sizes(assignments) == [len(docs) // 8] * 8
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {doc.text for doc in docs}
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    df = spark.range(40).selectExpr("int(id % 2) AS shard", "19 - id div 2 AS slot")
    sharding.write_shards(df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(20))


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards_by_id(spark, 0) == []
    with pytest.raises(ValueError):
        assign_shards_by_id(spark, 5, shards=0)
