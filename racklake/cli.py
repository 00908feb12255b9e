"""Command-line interface. Each subcommand is a function whose parameters define its options."""

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.catalog import all_queries
from racklake.functions.rules import SUPPORTED_SENSORS
from racklake.plans.intake.outbox import mark_delivered, publish_outbox, summarise_runs
from racklake.plans.intake.receipts import DeliveryFailed, deliver_outbox
from racklake.plans.intake.submissions import ingest_submissions
from racklake.plans.lake import compaction
from racklake.plans.lake.atomic_zones import load_new_messages
from racklake.plans.lake.backfill import backfill_averages
from racklake.plans.lake.consistency import audit_zones
from racklake.plans.lake.repair import describe_repair, import_zones, repair_zones
from racklake.plans.lake.versioned_rules import replay_raw_zone
from racklake.plans.reports.lake_reports import run_reports
from racklake.plans.serving import lookups
from racklake.plans.serving.arguments import DAYS, LIMIT
from racklake.plans.serving.outcomes import serve_requests
from racklake.plans.topic.inspection import (
    PEEK_MESSAGES,
    TAIL_OFFSETS,
    get_head_messages,
    get_tail_messages,
)
from racklake.session import build_session
from racklake.sources.files import Storage
from racklake.sources.generator import DEFAULT_SOURCE, generate_outbox
from racklake.sources.snapshots import SnapshotStore
from racklake.sources.topics import DEFAULT_TOPIC, MessageLog, open_log
from racklake.sources.workspace import write_table
from racklake.sources.zones import CURATED, ZONES, ZoneNotAvailable, register_views
from racklake.streaming import (
    alarms,
    heat_humidity,
    heavy_sources,
    silences,
    upserts,
    windowed,
)
from racklake.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER, run_job
from racklake.streaming.scoring import scoring_sinks
from racklake.streaming.zone_ingest import run_zone_ingest

STREAMING_JOBS = {
    "alarms": alarms.alarm_sinks,
    "anomaly-rate": windowed.anomaly_rate_sinks,
    "anomaly-sessions": windowed.anomaly_session_sinks,
    "deduplicate": upserts.deduplication_sinks,
    "guarded-averages": windowed.guarded_average_sinks,
    "heat-humidity": heat_humidity.heat_humidity_sinks,
    "heavy-sources": heavy_sources.heavy_source_sinks,
    "latest-cache": upserts.latest_cache_sinks,
    "live-averages": upserts.live_average_sinks,
    "silences": silences.silence_sinks,
}

_HELP = {
    "log": "kafka://host:port[,host:port], or a Parquet file or folder of messages",
    "trigger": f"the time between batches, or {AVAILABLE_NOW} to catch up and end",
    "batch_size": "the most Kafka offsets, or files of a folder, in one batch",
    "receipts_dir": "where receipts are kept across attempts; by default beside the new outbox",
    "duration_seconds": "0 runs until stopped",
    "job": ", ".join(STREAMING_JOBS),
    "rules": "a Parquet table of versioned sensor rules",
    "wait_seconds": "look at the messages that arrive within this time; 0 starts at the earliest",
    "statement": f"may read the views {', '.join(zone.view for zone in ZONES)}",
}
_PARSERS = {int: int, float: float}


class NotFound(LookupError):
    """Raised when a lookup with valid arguments returns no rows."""


def ingest(
    spark: SparkSession,
    log: MessageLog,
    lake_root: str,
    checkpoint_root: str,
    topic: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
    duration_seconds: float = 0,
) -> None:
    """Stream a topic into the raw, curated and consumption zones."""
    run_zone_ingest(
        spark, log, topic, lake_root, checkpoint_root, trigger, duration_seconds
    )


def stream(
    spark: SparkSession,
    job: str,
    log: MessageLog,
    output_dir: str,
    topic: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
    duration_seconds: float = 0,
) -> None:
    """Run a named streaming job; rerunning with the same output directory resumes it."""
    build_sinks = _resolve_choice(job, STREAMING_JOBS)
    run_job(
        build_sinks, log.stream(spark, topic), output_dir, trigger, duration_seconds
    )


def score(
    spark: SparkSession,
    log: MessageLog,
    lake_root: str,
    output_dir: str,
    topic: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
    duration_seconds: float = 0,
) -> None:
    """Score streaming readings against the curated zone's history and write the outliers."""
    build_sinks = partial(scoring_sinks, history=CURATED.read(spark, lake_root))
    run_job(
        build_sinks, log.stream(spark, topic), output_dir, trigger, duration_seconds
    )


def report(spark: SparkSession, lake_root: str, output_dir: str) -> None:
    """Write the four reports on the curated zone as CSV and Markdown."""
    run_reports(spark, lake_root, output_dir)


def compact(
    spark: SparkSession, lake_root: str, new_lake_root: str | None = None
) -> DataFrame | None:
    """Compact the curated zone's files, either while its stream is running or into a new lake."""
    if new_lake_root is None:
        return compaction.compact_live_zone(spark, lake_root)
    return compaction.compact(spark, lake_root, new_lake_root)


def audit(spark: SparkSession, lake_root: str) -> DataFrame:
    """Reconcile consecutive zones, counting missing and extra readings per day."""
    return audit_zones(spark, lake_root).orderBy("day", "sensor_type")


def load(
    spark: SparkSession, log: MessageLog, store_root: str, topic: str | None = None
) -> None:
    """Incrementally load new messages into a versioned lake, with one version per arrival day."""
    load_new_messages(SnapshotStore(spark, store_root), log.read(spark, topic))


def repair(
    spark: SparkSession, store_root: str, lake_root: str | None = None
) -> DataFrame:
    """Repair a versioned lake from its raw zone, optionally importing an unversioned lake first."""
    store = SnapshotStore(spark, store_root)
    if lake_root:
        import_zones(store, *(zone.read(spark, lake_root) for zone in ZONES))
    return describe_repair(store.snapshot(), repair_zones(store)).orderBy(
        "day", "sensor_type"
    )


def backfill(
    spark: SparkSession, lake_root: str, output_dir: str, year: int, month: int
) -> None:
    """Backfill one month's five-minute averages from the curated zone, including late readings."""
    month_filter = (F.col("year") == year) & (F.col("month") == month)
    readings_df = CURATED.read(spark, lake_root).filter(month_filter)
    backfill_averages(readings_df, SnapshotStore(spark, output_dir))


def replay(spark: SparkSession, rules: str, lake_root: str, new_lake_root: str) -> None:
    """Reprocess the raw zone into a new lake using the given rules table."""
    replay_raw_zone(spark.read.parquet(rules), lake_root, new_lake_root)


def generate(
    spark: SparkSession,
    log: MessageLog,
    count: int = 200,
    source: str = DEFAULT_SOURCE,
    topic: str = DEFAULT_TOPIC,
    seed: int = 0,
    span_minutes: float = 0,
    dry_run: bool = False,
) -> DataFrame:
    """Publish synthetic readings and summarise the run; a dry run prints them instead."""
    outbox_df = generate_outbox(spark, count, source, topic, seed, span_minutes)
    messages_df = publish_outbox(outbox_df, log, dry_run)
    return (
        messages_df
        if dry_run
        else summarise_runs(mark_delivered(outbox_df, messages_df))
    )


def publish(
    spark: SparkSession,
    outbox: str,
    log: MessageLog,
    new_outbox: str,
    receipts_dir: str | None = None,
) -> DataFrame:
    """Publish a Parquet outbox's unsent rows and write an updated copy; resumable on failure."""
    if Storage(spark, new_outbox).exists(new_outbox):
        raise FileExistsError(f"{new_outbox} exists already")
    outbox_df = spark.read.parquet(outbox)
    store = SnapshotStore(spark, receipts_dir or f"{new_outbox.rstrip('/')}-receipts")
    published_df = deliver_outbox(outbox_df, log, store).withColumnRenamed(
        "send_id", "send_order"
    )
    return summarise_runs(
        write_table(mark_delivered(outbox_df, published_df), new_outbox)
    )


def submit(
    spark: SparkSession,
    submissions: str,
    log: MessageLog,
    rejects_dir: str,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Validate a Parquet table of submitted readings, publish valid rows and count them by key."""
    messages_df = ingest_submissions(
        spark.read.parquet(submissions), log, rejects_dir, topic
    )
    return messages_df.groupBy("topic", "message_key").count()


def peek(
    spark: SparkSession,
    log: MessageLog,
    topic: str | None = None,
    count: int = PEEK_MESSAGES,
    wait_seconds: float = 0,
) -> DataFrame:
    """Show a topic's earliest messages, or wait for the next ones to arrive."""
    if wait_seconds:
        messages_df = log.read_next(spark, topic, wait_seconds)
    else:
        messages_df = log.read_start(spark, topic, count)
    return get_head_messages(messages_df, count).orderBy("topic", "place")


def tail(
    spark: SparkSession,
    log: MessageLog,
    topic: str | None = None,
    count: int = TAIL_OFFSETS,
) -> DataFrame:
    """Show the messages at the latest offsets of each partition."""
    return get_tail_messages(log.read_end(spark, topic, count), count)


def sensors(spark: SparkSession) -> DataFrame:
    """List the supported sensor types."""
    return spark.range(1).select(
        F.explode(F.lit(SUPPORTED_SENSORS)).alias("sensor_type")
    )


def latest(
    spark: SparkSession, log: MessageLog, sensor: str, topic: str | None = None
) -> DataFrame:
    """Show a sensor type's latest reading from the tail of the topic."""
    latest_df = lookups.get_latest_messages(
        log.read_end(spark, topic, TAIL_OFFSETS), [sensor]
    )
    return _require_non_empty(
        latest_df, f"a {sensor} reading near the end of the topic"
    )


def stats(
    spark: SparkSession, lake_root: str, sensor: str, days: int = DAYS.default
) -> DataFrame:
    """Show a sensor type's daily statistics for the last N days."""
    stats_df = lookups.look_up_daily_stats(spark, lake_root, sensor, days)
    return _require_non_empty(stats_df, f"{sensor} readings of the last {days} days")


def anomalies(
    spark: SparkSession,
    lake_root: str,
    sensor: str | None = None,
    limit: int = LIMIT.default,
) -> DataFrame:
    """Show the most recent anomalies."""
    return lookups.look_up_anomalies(spark, lake_root, sensor, limit)


def serve(
    spark: SparkSession,
    requests: str,
    log: MessageLog,
    lake_root: str,
    output_dir: str,
    topic: str | None = None,
) -> DataFrame:
    """Process a Parquet request table, write responses to a new directory and count outcomes."""
    readings_df = (
        CURATED.read(spark, lake_root) if CURATED.exists(spark, lake_root) else None
    )
    requests_df = spark.read.parquet(requests)
    messages_df = log.read(spark, topic)
    outcomes_df = serve_requests(requests_df, readings_df, messages_df, output_dir)
    return outcomes_df.groupBy("status", "outcome").count()


def sql(spark: SparkSession, lake_root: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the lake's zones."""
    register_views(spark, lake_root)
    return spark.sql(statement)


def query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> None:
    """Run a named query on a data directory; write the result as Parquet or show the first rows."""
    result_df = _resolve_choice(name, all_queries())(spark, data_dir)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)


STREAMING_COMMANDS = (ingest, stream, score)
COMMANDS = (
    *(generate, publish, submit),
    *STREAMING_COMMANDS,
    *(audit, backfill, compact, load, repair, replay),
    *(peek, tail, sensors, latest, stats, anomalies, serve),
    *(report, sql, query),
)


def _require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Materialise a small lookup result once, raising ``NotFound`` if it is empty."""
    arrow_table = df.toArrow()
    if not len(arrow_table):
        raise NotFound(f"Not found: {description}")
    return df.sparkSession.createDataFrame(arrow_table)


def _resolve_choice(name: str, choices: dict):
    if name not in choices:
        raise ValueError(
            f"Unknown name {name!r}; choose from {', '.join(sorted(choices))}"
        )
    return choices[name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="racklake")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        if command in STREAMING_COMMANDS:
            subparser.add_argument("--batch-size", type=int, help=_HELP["batch_size"])
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation is bool:
                subparser.add_argument(flag, action="store_true")
                continue
            subparser.add_argument(
                flag,
                type=_PARSERS.get(parameter.annotation, str),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=_HELP.get(parameter.name),
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print any returned rows as JSON Lines."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if "log" in options:
        options["log"] = open_log(options["log"], options.pop("batch_size", None))
    try:
        result_df = command(
            spark or build_session(f"racklake {command.__name__}"), **options
        )
    except (ValueError, OSError, ZoneNotAvailable, NotFound, DeliveryFailed) as error:
        parser.exit(1, f"racklake: {error}\n")
    if result_df is not None:
        json_df = result_df.select(
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        )
        for (line,) in json_df.toLocalIterator():
            print(line)
