"""End-to-end pipeline from queued and submitted readings to a report."""

from pyspark.sql import DataFrame, SparkSession

from racklake.plans.intake.outbox import publish_outbox
from racklake.plans.intake.submissions import ingest_submissions
from racklake.plans.reports.summaries import compute_sensor_stats
from racklake.sources.files import join_path
from racklake.sources.report_files import Report
from racklake.sources.tables import read_submissions, read_table
from racklake.sources.topics import FolderLog, open_retained_log
from racklake.sources.workspace import materialize, new_scratch_path
from racklake.sources.zones import CURATED
from racklake.streaming.runner import Sink, run_job
from racklake.streaming.zone_ingest import zone_sink


def _curation_sinks(messages: DataFrame, lake_root: str) -> list[Sink]:
    return [zone_sink(CURATED, messages, lake_root)]


def run_platform(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Run the publish, curate and report stages under ``root``, stopping at the first failure.

    The retained log is read-only, so new messages go to a separate log and the stream reads from
    both. Returns the sensor statistics, which are also written to ``root/reports``.
    """
    log = FolderLog(join_path(root, "topic"))
    lake_root = join_path(root, "lake")
    publish_outbox(read_table(spark, data_dir, "producer_outbox"), log)
    ingest_submissions(
        read_submissions(spark, data_dir), log, join_path(root, "rejected")
    )

    messages = open_retained_log(data_dir).stream(spark).unionByName(log.stream(spark))
    run_job(_curation_sinks, messages, lake_root)

    statistics = materialize(compute_sensor_stats(CURATED.read(spark, lake_root)))
    report = Report.of("sensor_statistics", "Sensor statistics", statistics)
    report.write_csv(spark, join_path(root, "reports"))
    return statistics


def readings_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensor statistics across all retained, queued and submitted readings."""
    return run_platform(spark, data_dir, new_scratch_path(spark, "platform"))
