"""Publish queued messages from the gateway outbox and reconcile their delivery."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.operators.columns import union_all
from racklake.operators.curation import FIELD_COLUMNS, decode_complete_messages, decode
from racklake.operators.encoding import encode_messages, with_payload_fields
from racklake.operators.joins import join_with_hot_key_broadcast
from racklake.operators.ordered import ID_SLICE, top_n_per_group, with_running
from racklake.schemas import PAYLOAD_SCHEMA, POSITION_KEY
from racklake.sources.tables import read_messages, read_table
from racklake.sources.topics import FolderLog, MessageLog, publish
from racklake.sources.workspace import new_scratch_path

PENDING = "pending"
DELIVERED = "delivered"
FAILED = "failed"
SAMPLE_SIZE = 10


def _with_payload_names(outbox: DataFrame) -> DataFrame:
    return outbox.withColumnRenamed("timestamp_ms", "timestamp")


def _unacknowledged(outbox: DataFrame) -> DataFrame:
    return _with_payload_names(outbox).filter(F.col("send_state").isin(PENDING, FAILED))


def encode_unsent_messages(outbox: DataFrame) -> DataFrame:
    """Encode pending and failed rows as messages, leaving their values unchanged."""
    return encode_messages(_unacknowledged(outbox), order="send_id")


def publish_outbox(
    outbox: DataFrame, log: MessageLog, dry_run: bool = False
) -> DataFrame:
    """Publish pending and failed rows unchanged, preserving queue order within each key.

    Returns the messages. A dry run returns those that would be sent without publishing them.
    """
    outgoing = encode_unsent_messages(outbox)
    return outgoing if dry_run else publish(outgoing, log)


def mark_delivered(outbox: DataFrame, published: DataFrame) -> DataFrame:
    """Return the outbox with published rows marked as delivered so later runs don't resend them."""
    ack = F.struct(
        F.lit(DELIVERED).alias("send_state"),
        F.col("partition_id").alias("ack_partition"),
        F.col("message_offset").alias("ack_offset"),
    )
    acks = published.select(F.col("send_order").alias("send_id"), ack.alias("ack"))
    ack_fields = acks.select("ack.*").columns
    updated_state = F.coalesce("ack", F.struct(*ack_fields))
    return (
        outbox.join(acks, "send_id", "left")
        .withColumns({name: updated_state[name] for name in ack_fields})
        .select(*outbox.columns)
    )


def with_key_sequence(messages: DataFrame) -> DataFrame:
    """Add a one-based ``key_sequence`` per topic and message key, in offset order."""
    return with_running(
        messages,
        keys=["topic", "message_key"],
        order=F.col("message_offset"),
        totals={"key_sequence": (F.sum, F.lit(1))},
        width=ID_SLICE,
        inclusive=True,
    )


def summarise_runs(outbox: DataFrame) -> DataFrame:
    """Summarise each producer run with send counts by outcome and its first acknowledgements."""
    send_state = F.col("send_state")
    counts = {
        "sent": F.count("*"),
        "delivered": F.count_if(send_state == DELIVERED),
        "failed": F.count_if(send_state == FAILED),
        "anomaly_count": F.count_if("anomaly"),
    }
    totals = (
        outbox.filter(send_state.isin(DELIVERED, FAILED))
        .groupBy("run_id", "sensor")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("run_id")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.sort_array(F.collect_list(F.struct("sensor", "sent"))).alias(
                "per_sensor"
            ),
        )
    )
    ack = F.struct("sensor", "ack_partition", "ack_offset").alias("ack")
    samples = (
        top_n_per_group(
            outbox.filter(send_state == DELIVERED), ["run_id"], ["send_id"], SAMPLE_SIZE
        )
        .groupBy("run_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", ack))).alias("first"))
    )
    return (
        totals.join(samples, "run_id", "left")
        .withColumn("delivery_sample", F.coalesce("first.ack", F.array()))
        .drop("first")
    )


def reconcile_deliveries(outbox: DataFrame, messages: DataFrame) -> DataFrame:
    """Check each delivered send against the message at its acknowledged partition and offset."""
    sends = _with_payload_names(outbox).filter(F.col("send_state") == DELIVERED)
    sends = sends.select(
        "send_id",
        "run_id",
        "topic",
        F.col("ack_partition").alias("partition_id"),
        F.col("ack_offset").alias("message_offset"),
        F.struct(*PAYLOAD_SCHEMA).alias("sent"),
    )
    is_intact = reduce(
        and_,
        (
            F.col("sent")[field] == F.col(column)
            for field, column in FIELD_COLUMNS.items()
        ),
    )
    outcome = (
        F.when(F.col("ingestion_time").isNull(), "lost")
        .when(is_intact, "intact")
        .otherwise("damaged")
    )
    # Sends without a position bypass the join to avoid skew on the null join key.
    has_position = (
        F.col("partition_id").isNotNull() & F.col("message_offset").isNotNull()
    )
    joined = decode(
        join_with_hot_key_broadcast(
            sends.filter(has_position), messages, POSITION_KEY, "left"
        )
    )
    return union_all(
        [
            joined.select(
                "send_id", "run_id", outcome.alias("outcome"), "ingestion_time"
            ),
            sends.filter(~has_position).select(
                "send_id", "run_id", F.lit("no_position").alias("outcome")
            ),
        ]
    )


def find_unacknowledged_in_topic(outbox: DataFrame, messages: DataFrame) -> DataFrame:
    """Return unacknowledged sends already in the topic, with their copy count and first arrival.

    A send can fail after the broker has stored the message, so retrying would create a duplicate.
    """
    join_keys = ["topic", *PAYLOAD_SCHEMA]
    payload_counts = (
        decode_complete_messages(messages)
        .withColumnsRenamed({column: field for field, column in FIELD_COLUMNS.items()})
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("copy_count"),
            F.min("ingestion_time").alias("first_arrival"),
        )
    )
    return join_with_hot_key_broadcast(
        _unacknowledged(outbox), payload_counts, join_keys
    ).select("send_id", "run_id", "send_state", "copy_count", "first_arrival")


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the queued readings to a ``FolderLog`` and return the stored messages."""
    log = FolderLog(new_scratch_path(spark, "topic"))
    stored = with_key_sequence(
        publish_outbox(read_table(spark, data_dir, "producer_outbox"), log)
    )
    send_id = F.col("send_order").alias("send_id")
    return with_payload_fields(
        stored.select(send_id, "topic", "message_key", "key_sequence", "raw_json")
    )


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery statistics for each producer run."""
    return summarise_runs(read_table(spark, data_dir, "producer_outbox"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each acknowledged reading is intact, damaged or lost in the topic."""
    outbox = read_table(spark, data_dir, "producer_outbox")
    return reconcile_deliveries(outbox, read_messages(spark, data_dir))


def redundant_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending and failed sends that reached the topic and would be duplicated on retry."""
    outbox = read_table(spark, data_dir, "producer_outbox")
    return find_unacknowledged_in_topic(outbox, read_messages(spark, data_dir))
