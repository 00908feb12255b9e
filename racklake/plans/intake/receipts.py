"""Resumable outbox delivery that records a receipt for every delivered message.

Receipts are committed after each batch, so a retry sends only the remaining messages. A batch is
redelivered only if the process is killed between publishing it and committing its receipts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.operators.columns import union_all
from racklake.operators.encoding import with_payload_fields
from racklake.operators.ordered import with_rank
from racklake.plans.intake.outbox import FAILED, PENDING, encode_unsent_messages
from racklake.schemas import POSITION_KEY, reading_columns
from racklake.sources.snapshots import Snapshot, SnapshotStore, Table
from racklake.sources.tables import read_messages, read_table
from racklake.sources.topics import FolderLog, MessageLog
from racklake.sources.workspace import new_scratch_path

RECEIPTS = Table(
    "receipts",
    {
        "send_id": "bigint",
        "run_id": "bigint",
        "attempt": "int",
        **reading_columns(*POSITION_KEY),
    },
)
# One row per attempt and sensor, plus a total row per attempt with a null sensor.
TALLIES = Table(
    "tallies",
    {
        "attempt": "int",
        "sensor": "string",
        **dict.fromkeys(["sent", "delivered", "failed", "anomaly_count"], "bigint"),
    },
)
_ATTEMPT = "attempt"


class DeliveryFailed(RuntimeError):
    """A delivery attempt failed before draining the outbox. Its receipts and counts are committed."""


def _sends_without_receipt(outbox: DataFrame, snapshot: Snapshot) -> DataFrame:
    queued = outbox.filter(F.col("send_state").isin(PENDING, FAILED))
    return queued.join(snapshot.read(RECEIPTS), "send_id", "anti")


def _write_attempt_counts(
    outbox: DataFrame, store: SnapshotStore, attempt: int, has_failed: bool
) -> None:
    """Write an attempt's delivery counts, per sensor and in total.

    On failure, only the first undelivered message counts as failed; the rest were never attempted.
    """
    draft = store.draft()
    receipts = draft.read(RECEIPTS).filter(F.col("attempt") == attempt)
    sends = outbox.join(receipts.select("send_id", "message_offset"), "send_id")
    if has_failed:
        sends = union_all(
            [sends, _sends_without_receipt(outbox, draft).orderBy("send_id").limit(1)]
        )
    agg_exprs = [
        F.count("*").alias("sent"),
        F.count("message_offset").alias("delivered"),
        F.count_if(F.isnull("message_offset")).alias("failed"),
        F.count_if("anomaly").alias("anomaly_count"),
    ]
    counts = union_all([sends.groupBy("sensor").agg(*agg_exprs), sends.agg(*agg_exprs)])
    draft.append(TALLIES, counts.withColumn("attempt", F.lit(attempt)))
    draft.commit(_ATTEMPT, attempt)


def deliver_outbox(
    outbox: DataFrame, log: MessageLog, store: SnapshotStore
) -> DataFrame:
    """Publish the pending and failed rows that have no receipt in the store; return all receipts.

    Raises ``DeliveryFailed`` if publishing fails.
    """
    snapshot = store.snapshot()
    attempt = snapshot.applied.get(_ATTEMPT, 0) + 1
    send_metadata = outbox.select("send_id", "run_id", F.lit(attempt).alias("attempt"))
    try:
        for batch in log.publish_in_waves(
            encode_unsent_messages(_sends_without_receipt(outbox, snapshot))
        ):
            draft = store.draft()
            draft.append(
                RECEIPTS,
                batch.join(send_metadata, F.col("send_order") == F.col("send_id")),
            )
            draft.commit(_ATTEMPT, attempt)
    except Exception as exc:
        _write_attempt_counts(outbox, store, attempt, has_failed=True)
        raise DeliveryFailed(
            f"Attempt {attempt} failed and can be resumed: {exc}"
        ) from exc
    _write_attempt_counts(outbox, store, attempt, has_failed=False)
    return store.read(RECEIPTS)


@dataclass(frozen=True)
class FailingLog(FolderLog):
    """A log that simulates a broker outage after accepting the first half of the messages."""

    def publish_in_waves(self, outgoing: DataFrame) -> Iterator[DataFrame]:
        """Publish and yield the first half of the messages (rounded down), then raise if any remain."""
        ranked = with_rank(outgoing, [], "send_order")
        count = outgoing.count()
        yield from super().publish_in_waves(
            ranked.filter(F.col("rank") < count // 2).drop("rank")
        )
        if count:
            raise ConnectionError("The rehearsed outage")


def outbox_delivery_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the outbox to a copy of the topic, resuming after a simulated failure halfway through.

    Returns each receipt joined to the fields of the message at its log position.
    """
    outbox = read_table(spark, data_dir, "producer_outbox")
    log = FolderLog(new_scratch_path(spark, "topic"))
    log.extend(read_messages(spark, data_dir))
    store = SnapshotStore(spark, new_scratch_path(spark, "receipts"))
    try:
        deliver_outbox(outbox, FailingLog(log.path), store)
    except DeliveryFailed as exc:
        if not isinstance(exc.__cause__, ConnectionError):
            raise
    delivered = with_payload_fields(
        deliver_outbox(outbox, log, store).join(log.read(spark), POSITION_KEY)
    )
    return delivered.select(
        *RECEIPTS.schema, "message_key", "value", "timestamp_ms", "source"
    )
