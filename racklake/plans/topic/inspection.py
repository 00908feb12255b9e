"""Inspect topic partitions without parsing message payloads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racklake.functions.clock import MINUTE_MS, floor_timestamp
from racklake.operators.joins import Lookup
from racklake.operators.ordered import ID_SLICE, filter_with_lag, top_n_per_group
from racklake.schemas import POSITION_KEY, TOPIC_PARTITION
from racklake.sources.tables import read_messages
from racklake.sources.workspace import written

TAIL_OFFSETS = 200
PEEK_MESSAGES = 20


def get_tail_messages(messages: DataFrame, count: int = TAIL_OFFSETS) -> DataFrame:
    """Return messages in the last ``count`` offsets of each partition. Gaps yield fewer rows."""
    offset = F.col("message_offset")
    cutoffs = written(
        messages.groupBy(*TOPIC_PARTITION).agg((F.max(offset) - count).alias("after"))
    )
    # The minimum cutoff is known before the scan, so predicate pushdown can skip older row groups.
    recent = messages.filter(offset > cutoffs.select(F.min("after")).scalar())
    tail = recent.join(cutoffs, TOPIC_PARTITION).filter(offset > F.col("after"))
    return tail.select(*messages.columns)


def get_head_messages(messages: DataFrame, count: int = PEEK_MESSAGES) -> DataFrame:
    """Return the first ``count`` messages of each topic, ranked by partition and offset.

    Only position columns are fully scanned. Their bounds let the payload scan skip later row groups.
    """
    head = Lookup.of(
        top_n_per_group(
            messages.select(*POSITION_KEY), ["topic"], POSITION_KEY[1:], count
        )
    )
    max_partition, max_offset = head.rows.agg(*map(F.max, POSITION_KEY[1:])).first()
    candidates = messages.filter(F.col("partition_id") <= F.lit(max_partition))
    candidates = candidates.filter(F.col("message_offset") <= F.lit(max_offset))
    return head.join(candidates, POSITION_KEY).select(
        "topic", "place", *POSITION_KEY[1:], "message_key", "raw_json"
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return missing offset ranges per partition, with the ingestion times before and after."""
    offset = F.col("message_offset")
    prev_offset = F.col("previous.message_offset")
    after_gaps = filter_with_lag(
        messages.select(*POSITION_KEY, "ingestion_time"),
        keys=TOPIC_PARTITION,
        order="message_offset",
        keep=offset - 1 > prev_offset,
        columns=["ingestion_time"],
        width=ID_SLICE,
    )
    return after_gaps.select(
        *TOPIC_PARTITION,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - 1 - prev_offset).alias("missing_count"),
        F.col("previous.ingestion_time").alias("arrived_before"),
        F.col("ingestion_time").alias("arrived_after"),
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute each partition's volume, topic share, peak minute and top key in one scan."""
    counts = (
        messages.withColumns(
            {
                "minute": floor_timestamp("ingestion_time", MINUTE_MS),
                "bytes": F.coalesce(F.octet_length("raw_json"), F.lit(0)),
            }
        )
        .groupingSets(
            [[*TOPIC_PARTITION, "minute"], [*TOPIC_PARTITION, "message_key"]],
            *TOPIC_PARTITION,
            "minute",
            "message_key",
        )
        .agg(F.count("*").alias("messages"), F.sum("bytes").alias("bytes"))
    )

    def per_minute(column: str):
        return F.when(F.col("minute").isNotNull(), F.col(column))

    def most_frequent(column: str):
        sort_key = F.when(
            F.col(column).isNotNull(), F.struct(-F.col("messages"), column)
        )
        return F.min_by(column, sort_key)

    topic_total = F.sum("message_count").over(Window.partitionBy("topic"))
    partition_stats = counts.groupBy(*TOPIC_PARTITION).agg(
        F.sum(per_minute("messages")).alias("message_count"),
        F.sum(per_minute("bytes")).alias("payload_bytes"),
        most_frequent("minute").alias("peak_minute"),
        F.max(per_minute("messages")).alias("peak_count"),
        most_frequent("message_key").alias("top_key"),
    )
    return partition_stats.select(
        *TOPIC_PARTITION,
        "message_count",
        (F.col("message_count") / topic_total).alias("topic_share"),
        "payload_bytes",
        "peak_minute",
        "peak_count",
        "top_key",
    )


def compute_key_placement(messages: DataFrame) -> DataFrame:
    """Find the most used partition per topic and key, and count its messages in other partitions.

    Ordering is only guaranteed within a partition, so those messages may be consumed out of order.
    Ties for ``home_partition`` go to the lowest partition ID.
    """
    count = F.col("count")
    return (
        messages.filter(F.col("message_key").isNotNull())
        .groupBy("topic", "message_key", "partition_id")
        .count()
        .groupBy("topic", "message_key")
        .agg(
            F.sum(count).alias("message_count"),
            F.count("*").alias("partition_count"),
            F.min_by("partition_id", F.struct(-count, "partition_id")).alias(
                "home_partition"
            ),
            (F.sum(count) - F.max(count)).alias("stray_count"),
        )
    )


def topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages in the last 200 offsets of each topic partition."""
    return get_tail_messages(read_messages(spark, data_dir))


def peek_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 messages of each topic for debugging."""
    return get_head_messages(read_messages(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets that the streaming job silently skips."""
    return find_offset_gaps(read_messages(spark, data_dir))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load on each topic partition to help decide when to add partitions."""
    return compute_partition_load(read_messages(spark, data_dir))


def key_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each key maps to a single partition, as per-key ordering requires."""
    return compute_key_placement(read_messages(spark, data_dir))
