"""Heavy-hitter detection for the racks on a topic, with state independent of fleet size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.operators.curation import decode_complete_messages
from racklake.sources.snapshots import SnapshotStore, Table
from racklake.streaming.runner import Sink, run_on_retained_log

# For 3,000 tracked items, Spark uses a frequent-items sketch with 4,096 slots. Its maximum count
# error is 3.5 / 4,096, under 0.1% of all messages. A 0.75% threshold therefore reports every source
# with at least 1% and none below 0.5%, so at most 200 sources can qualify.
MAX_TRACKED_SOURCES = 3_000
MIN_REPORTED_SHARE = 0.0075
MAX_REPORTED_SOURCES = 200

HEAVY_SOURCES = Table(
    "heavy_sources",
    {
        "sensor_source": "string",
        "estimated_count": "bigint",
        "total_messages": "bigint",
    },
)


def heavy_source_sinks(messages: DataFrame, root: str) -> list[Sink]:
    """Maintain the table of heavy-hitter racks. The only state is one sketch and a count."""
    top_sources = F.call_function(
        "approx_top_k",
        F.col("sensor_source"),
        F.lit(MAX_REPORTED_SOURCES),
        F.lit(MAX_TRACKED_SOURCES),
    )
    totals = decode_complete_messages(messages).agg(
        top_sources.alias("leaders"), F.count("*").alias("total_messages")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        heavy_hitters = batch_df.select(
            F.inline("leaders").alias("sensor_source", "estimated_count"),
            "total_messages",
        ).filter(
            F.col("estimated_count") >= F.col("total_messages") * MIN_REPORTED_SHARE
        )
        # Rewrite replayed batches too: the sketch state is only saved if the batch is consumed.
        draft = SnapshotStore(batch_df.sparkSession, root).draft()
        draft.replace(HEAVY_SOURCES, heavy_hitters)
        draft.commit("heavy-sources", batch_id)

    return [
        Sink(
            "heavy-sources",
            totals.writeStream.outputMode("complete").foreachBatch(write_batch),
        )
    ]


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources that sent approximately 1% or more of the complete messages."""
    root = run_on_retained_log(spark, data_dir, heavy_source_sinks)
    return SnapshotStore(spark, root).read(HEAVY_SOURCES)
