"""Test rendezvous hashing for weighted distribution, minimal reassignment and contiguous slots."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from racklake.llm.sharding import (
    assign_shards,
    document_shards,
    uniform_shard_weights,
    rendezvous_shard,
)
from racklake.session import session_settings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    NO_BROADCASTS,
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    assert_no_python_udfs,
    documents,
    read_input_rows,
    write_corpus,
)


def reference_rendezvous_shard(key, num_shards):
    spark_seed = 42
    key_hash = (
        spark_seed
        if key is None
        else xxhash.xxh64_intdigest(str(key).encode(), spark_seed)
    )
    seed = xxhash.xxh64_intdigest(key_hash.to_bytes(8, "little"), spark_seed)
    return max(
        range(num_shards),
        key=lambda n: xxhash.xxh64_intdigest(n.to_bytes(4, "little"), seed),
    )


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in sharded_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_query_matches_reference_on_sample_and_edge_case_documents(
    spark, data_dirs, tmp_path
):
    rows = [
        *read_input_rows(data_dirs["sf0.01"], "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
    ]
    result_df = document_shards(spark, write_corpus(tmp_path, documents=rows))
    encoded_rows = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    expected = [
        (
            key,
            len(content) + 1,
            zlib.crc32(content),
            "key",
            reference_rendezvous_shard(key, 16),
            reference_rendezvous_shard(key, 17),
        )
        for key, content in encoded_rows
    ]
    assert_same_rows(result_df.drop("slot"), expected)
    assert_contiguous_slots(result_df)
    assert_no_python_udfs(result_df)


def test_shard_sizes_follow_weights_and_resharding_moves_minimal_rows(spark):
    weights = {0: 1, 5: 2, 9: 5}
    configs = [weights, {**weights, 7: 2}, {0: 1, 9: 5}]
    shards_df = spark.range(40_000).select(
        *(rendezvous_shard(F.col("id"), config) for config in configs)
    )
    before, after_add, after_remove = zip(*shards_df.collect())
    assert Counter(before) == pytest.approx({0: 5_000, 5: 10_000, 9: 25_000}, rel=0.05)
    moved = Counter(new for old, new in zip(before, after_add) if old != new)
    assert moved == pytest.approx({7: 8_000}, rel=0.05)
    assert {old for old, new in zip(before, after_remove) if old != new} == {5}


def test_hot_key_slots_are_independent_of_partitioning(spark):
    df = spark.range(3_000).withColumn("source", F.least("id", F.lit(100)))
    baseline_df = assign_shards(df, "source", uniform_shard_weights(4), order_by=["id"])
    assert_contiguous_slots(baseline_df)
    expected = baseline_df.collect()
    with session_settings(
        spark, {**NO_BROADCASTS, "spark.sql.shuffle.partitions": "37"}
    ):
        result_df = assign_shards(
            df.repartition(5), "source", uniform_shard_weights(4), order_by=["id"]
        )
        assert_same_rows(result_df, expected)


def test_hot_key_slot_assignment_is_parallel_by_default(spark):
    df = spark.range(3_000).select("id", F.lit(None).cast("string").alias("source"))
    settings = {
        "spark.sql.shuffle.partitions": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        sharded_df = assign_shards(df, "source", uniform_shard_weights(4))
        slots, partition_ids = zip(
            *sharded_df.select("slot", F.spark_partition_id()).collect()
        )
    assert sorted(slots) == list(range(3_000))
    assert max(Counter(partition_ids).values()) < 500


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {"shard": F.lit("old"), "SLOT": F.lit("old")}
    )
    sharded_df = assign_shards(docs, "doc_id", uniform_shard_weights(2))
    assert_contiguous_slots(sharded_df)
    assert_filtered_rows(sharded_df.drop("shard", "slot"), EDGE_CASE_ROWS)
    assert (
        assign_shards(
            documents(spark, []), "doc_id", uniform_shard_weights(2)
        ).collect()
        == []
    )


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(F.lit(1), weights)
