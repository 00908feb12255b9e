"""Track each sink's progress through the topic using the commit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.operators import curation
from racklake.operators.as_of import max_as_of
from racklake.operators.joins import join_lookup
from racklake.schemas import POSITION_KEY, READING_SCHEMA, SERIES_KEY, TOPIC_PARTITION
from racklake.sources.tables import read_messages, read_table
from racklake.sources.workspace import materialize, new_scratch_path
from racklake.sources.zones import CURATED, RAW


def compute_commit_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the partition's end offset and the sink's offset lag as of each commit."""
    offset_history = messages.selectExpr(
        *TOPIC_PARTITION, "ingestion_time AS moment", "message_offset + 1 AS end_offset"
    )
    distinct_commits = commits.distinct().withColumn("moment", F.col("committed_at"))
    end_offsets = max_as_of(
        offset_history, distinct_commits, TOPIC_PARTITION, "end_offset"
    )
    lag = F.greatest(F.col("end_offset") - F.col("next_offset"), F.lit(0))
    joined = distinct_commits.join(end_offsets, [*TOPIC_PARTITION, "moment"])
    return joined.select(*commits.columns, "end_offset", lag.alias("offset_lag"))


def find_uncurated_messages(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return messages committed by the raw sink but not by the curated sink."""
    committed_offsets = commits.groupBy(*TOPIC_PARTITION).agg(
        *(
            F.max(F.when(F.col("sink") == zone.name, F.col("next_offset"))).alias(
                zone.name
            )
            for zone in (RAW, CURATED)
        )
    )
    offset = F.col("message_offset")
    return (
        join_lookup(messages, committed_offsets, TOPIC_PARTITION)
        .filter(
            (offset < F.col(RAW.name)) & (offset >= F.coalesce(CURATED.name, offset))
        )
        .select(*messages.columns)
    )


def catch_up_curated_zone(
    commits: DataFrame, messages: DataFrame, lake_root: str
) -> DataFrame:
    """Backfill messages that a crash left only in the raw zone, and return them with ``is_valid``.

    Valid readings are appended to the curated zone under ``lake_root``, which must not belong to a
    running stream. Positions already in the zone are skipped, so the backfill is idempotent.
    """
    spark = messages.sparkSession
    decoded = curation.decode(find_uncurated_messages(commits, messages))
    validated = curation.flag_anomalies(decoded).withColumn(
        "is_valid", curation.is_valid()
    )
    validated = materialize(validated)
    missing = validated.filter("is_valid").select(*READING_SCHEMA)
    if CURATED.exists(spark, lake_root):
        start_time = missing.select(F.min("ingestion_time")).scalar()
        existing = CURATED.read(spark, lake_root).filter(
            F.col("ingestion_time") >= start_time
        )
        missing = missing.join(existing, POSITION_KEY, "anti")
    CURATED.write(missing, lake_root, append=True)

    reading_cols = [*SERIES_KEY, "value", "event_time", "is_anomaly"]
    masked_cols = (
        F.when(F.col("is_valid"), F.col(name)).alias(name) for name in reading_cols
    )
    return validated.select(*POSITION_KEY, "is_valid", *masked_cols)


def sink_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sink's offset lag at every commit."""
    commits = read_table(spark, data_dir, "sink_commits")
    return compute_commit_lag(commits, read_messages(spark, data_dir))


def curated_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill messages committed by the raw sink but not yet by the curated sink."""
    commits = read_table(spark, data_dir, "sink_commits")
    return catch_up_curated_zone(
        commits, read_messages(spark, data_dir), new_scratch_path(spark, "lake")
    )
