"""Shard assignment by weighted rendezvous hashing, using only built-in Spark functions.

Each shard is scored by hashing its ID with the record's key, and the highest score is selected
(Thaler and Ravishankar, 1998; weights as in Schindelhauer and Schomaker, 2005). Scores do not
depend on other shards, so adding or removing a shard only moves records to or from that shard.
"""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racklake.llm.expressions import let, record
from racklake.llm.tables import read_corpus_table, text_or_empty
from racklake.operators.joins import broadcast_if_small
from racklake.sources.workspace import written

NUM_SHARDS = 16


def uniform_shard_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard ID for a key. Shards receive keys in proportion to their weights.

    The key is hashed as a string, so widening its type does not change its shard. Null is treated
    like any other key.
    """
    if not weights or not all(0 < weight < inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and every weight must be positive and finite"
        )
    shard_ids = F.lit(list(weights))
    shard_weights = F.lit([float(weight) for weight in weights.values()])

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column, weight: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5
            ) / 2.0**52
            return record(score=F.log(uniform) / weight, shard=shard)

        return F.array_max(F.zip_with(shard_ids, shard_weights, score_shard))["shard"]

    return let(F.xxhash64(key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame, key: str, weights: Mapping[int, float], order_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the whole row, which gives a deterministic pseudorandom order and
    spreads a hot key's rows across tasks. If the key and a few columns uniquely identify a row,
    pass those columns as ``order_by`` so the counting pass can prune the rest. Duplicate rows and
    rows with a null key stay in their key's shard and each get a slot. To avoid sorting a whole
    shard, it is split into hash ranges that are numbered in parallel, each offset by the row count
    of the preceding ranges.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_hash = F.xxhash64(key, *(order_by or [F.struct("*").cast("string")]))
    sharded = df.select(
        F.struct("*").alias("row"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        F.shiftright(sort_hash, 64 - n_partitions.bit_length()).alias("range"),
        sort_hash.alias("draw"),
    )
    shard_window = Window.partitionBy("shard").orderBy("range")
    range_offsets = (
        sharded.groupBy("shard", "range")
        .count()
        .select(
            "shard",
            "range",
            (F.sum("count").over(shard_window) - F.col("count")).alias("first"),
        )
    )
    tie_breaker = F.xxhash64(F.col("row").cast("string"))
    range_window = Window.partitionBy("shard", "range").orderBy("draw", tie_breaker)
    with_offsets = sharded.join(broadcast_if_small(range_offsets), ["shard", "range"])
    slot = F.col("first") + F.row_number().over(range_window) - 1
    passthrough_names = (
        name for name in df.columns if name.lower() not in ("shard", "slot")
    )
    passthrough_cols = (F.col("row")[name].alias(name) for name in passthrough_names)
    return with_offsets.select(*passthrough_cols, "shard", slot.alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 16 equal shards, and its shard if one is added."""
    content = text_or_empty().cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scale_out_shard = rendezvous_shard(
        F.col("doc_id"), uniform_shard_weights(NUM_SHARDS + 1)
    )
    sharded = assign_shards(written(docs), "doc_id", uniform_shard_weights(NUM_SHARDS))
    return sharded.withColumn("grown_shard", scale_out_shard)
