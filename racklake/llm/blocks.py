"""Partition documents into blocks of a few megabytes and compute exact key counts across blocks.

Deduplication needs corpus-wide counts for many keys per document. Stored as rows, those keys would
be several times larger than the text. Instead, each block pre-aggregates its keys, shuffles them as
packed lists to buckets that sum the counts, and receives the totals back in the same order. Even a
hot key that occurs in a third of the corpus therefore reaches its bucket only once per block.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racklake.llm.arrays import to_list_array, lengths_to_offsets, run_start_mask
from racklake.llm.tables import document_key, text_or_empty
from racklake.llm.texts import Texts
from racklake.operators.joins import join_lookup

# Session config key that overrides ``default_block_bytes``. A task needs about 30 times the block
# size in memory.
BLOCK_BYTES_CONF = "spark.racklake.blockBytes"
MIN_BLOCK_BYTES = 4 << 20
# Minimum bytes of text in a block for each list that it shuffles.
_BYTES_PER_LIST = 64
# Per-row overhead added to the text size, so that blocks of tiny texts are also bounded.
_ROW_BYTES = 32


@dataclass(frozen=True)
class Block:
    """The documents in one block, in an order that is deterministic across passes."""

    number: int
    doc_ids: pa.Array
    text_hashes: pa.Array
    texts: Texts

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        """Build a block, sorting the rows by id (nulls last) and then by text hash."""
        rows = rows.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        ids, hashes = (rows[name].combine_chunks() for name in ("doc_id", "text_hash"))
        return cls(rows["block"][0].as_py(), ids, hashes, Texts.of(rows["text"]))


@dataclass(frozen=True)
class _Groups:
    """Sort-based grouping: ``order`` holds the sort indices and ``heads`` the group offsets."""

    order: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "_Groups":
        order = np.argsort(values)
        return cls(order, np.flatnonzero(run_start_mask(values[order])))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.heads, append=len(self.order))

    def reduced(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values[self.order], self.heads)

    def to_members(self, group_values: np.ndarray) -> np.ndarray:
        values = np.empty(len(self.order), group_values.dtype)
        values[self.order] = np.repeat(group_values, self.sizes)
        return values


def default_block_bytes(corpus_bytes: int) -> int:
    """Return 4 MiB up to a 256 GiB corpus, then scale with its square root (80 MB for 100 TB).

    Every block sends a list to every bucket. With a fixed block size, the number of lists would
    grow quadratically with the corpus size.
    """
    return max(MIN_BLOCK_BYTES, isqrt(_BYTES_PER_LIST * corpus_bytes))


def _salt_duplicates(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add a salt, ``lot``, that spreads a hot key's ``copies`` evenly over ``lots``; others get 0.

    The duplicates are indistinguishable, and a random salt would change on task retry. They are
    therefore collapsed to one row before any shuffle, then regenerated for each salt value.
    """
    joined = join_lookup(df, hot_keys, ["key"], "left")
    salted = (
        joined.filter(F.col("lots").isNotNull())
        .groupBy("key", "copies", "lots")
        .agg(F.first("text").alias("text"))
        .withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
        .repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key", "lot"
        )
        .withColumn("copy", F.explode(F.sequence("lot", F.col("copies") - 1, "lots")))
    )
    unsalted = joined.filter(F.col("lots").isNull()).withColumn("lot", F.lit(0))
    return unsalted.select("key", "text", "lot").union(
        salted.select("key", "text", "lot")
    )


class BlockedCorpus:
    """A corpus hash-partitioned by id and text. All passes in a query reuse the same shuffle.

    Rows that share only their text or only their id are spread across blocks. Rows that share both
    stay in one block unless they would exceed the block size.
    """

    def __init__(self, docs: DataFrame):
        spark = docs.sparkSession
        rows = docs.select(
            document_key().alias("key"), text_or_empty().cast("binary").alias("text")
        )
        key_stats = rows.groupBy("key").agg(
            F.count("*").alias("copies"),
            F.sum(F.length("text").cast("long") + _ROW_BYTES).alias("bytes"),
        )
        dup_bytes = F.when(F.col("copies") > 1, F.col("bytes"))
        total_bytes, max_dup_bytes = (
            key_stats.agg(F.sum("bytes"), F.max(dup_bytes)).fillna(0).first()
        )
        block_bytes = int(
            spark.conf.get(BLOCK_BYTES_CONF, str(default_block_bytes(total_bytes)))
        )
        self.count = max(
            spark.sparkContext.defaultParallelism, ceil(total_bytes / block_bytes)
        )
        block_hash = F.xxhash64("key")
        if max_dup_bytes > block_bytes:
            n_salts = F.least("copies", F.ceil(F.col("bytes") / block_bytes)).alias(
                "lots"
            )
            hot_keys = key_stats.filter(dup_bytes > block_bytes).select(
                "key", "copies", n_salts
            )
            rows = _salt_duplicates(rows, hot_keys)
            block_hash = block_hash % self.count + F.col("lot")
        self._rows = rows.select(
            F.pmod(block_hash, F.lit(self.count)).alias("block"), "key.*", "text"
        )

    def apply(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the corpus with ``messages`` on ``block`` and apply ``func`` to each block."""
        cogrouped = self._rows.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, msgs: func(Block.of(rows), msgs), schema
        )

    def census(
        self, key_func: Callable[[Texts], np.ndarray], homes: bool = False
    ) -> DataFrame:
        """Count 64-bit hashes across all blocks and return messages for ``read_key_counts``.

        Keys are identified by their bucket plus 32 more bits. The rare keys that collide are
        counted together, so a total may overcount but never undercount. If ``homes`` is set, the
        messages also include the location of each key's first occurrence.
        """
        n_buckets = self.count
        optional_field = ", homes array<long>" if homes else ""
        partial_counts = self._rows.groupBy("block").applyInArrow(
            lambda rows: _count_block_keys(Block.of(rows), key_func, n_buckets, homes),
            f"bucket long, block long, keys array<int>, counts array<int>{optional_field}",
        )
        totals_schema = f"block long, bucket long, totals array<int>{optional_field}"
        return partial_counts.groupBy("bucket").applyInArrow(
            _merge_key_counts, totals_schema
        )


def read_key_counts(keys: np.ndarray, messages: pa.Table) -> dict[str, np.ndarray]:
    """Return the ``totals`` and, if requested, ``homes`` for each key that a block sent.

    ``homes`` encodes a key's first occurrence as block number * 2**32 + index within that block.
    """
    groups, messages = _Groups.of(keys), messages.sort_by("bucket")
    value_columns = messages.drop_columns(["block", "bucket"]).column_names
    return {
        name: groups.to_members(_flatten_to_numpy(messages[name]))
        for name in value_columns
    }


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _count_block_keys(
    block: Block, key_func: Callable[[Texts], np.ndarray], n_buckets: int, homes: bool
) -> pa.Table:
    keys = key_func(block.texts)
    groups = _Groups.of(keys)
    distinct_keys = keys[groups.order[groups.heads]]
    bucket_ids = ((distinct_keys >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    columns = {
        "keys": distinct_keys.astype(np.int32),
        "counts": groups.sizes.astype(np.int32),
    }
    if homes:
        columns["homes"] = (block.number << 32) + groups.reduced(
            np.minimum, np.arange(len(keys))
        )
    offsets = np.append(starts, len(distinct_keys))
    packed = {name: to_list_array(values, offsets) for name, values in columns.items()}
    return pa.table(
        {
            "bucket": bucket_ids[starts],
            "block": np.full(len(starts), block.number),
            **packed,
        }
    )


def _merge_key_counts(sent: pa.Table) -> pa.Table:
    groups = _Groups.of(_flatten_to_numpy(sent["keys"]))
    totals = np.minimum(
        groups.reduced(np.add, _flatten_to_numpy(sent["counts"])),
        np.iinfo(np.int32).max,
    )
    columns = {"totals": totals.astype(np.int32)}
    if "homes" in sent.column_names:
        columns["homes"] = groups.reduced(np.minimum, _flatten_to_numpy(sent["homes"]))
    offsets = lengths_to_offsets(
        sent["keys"].combine_chunks().value_lengths().to_numpy()
    )
    packed = {
        name: to_list_array(groups.to_members(values), offsets)
        for name, values in columns.items()
    }
    return pa.table({"block": sent["block"], "bucket": sent["bucket"], **packed})
