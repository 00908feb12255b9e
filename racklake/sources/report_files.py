"""Export reports to CSV, Markdown and the console."""

import csv
import io
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from racklake.schemas import to_ddl
from racklake.sources.files import Storage, join_path

EMPTY_REPORT = "_No rows produced._"
PREVIOUS_REPORTS_DIR = "_earlier"


@dataclass(frozen=True)
class Report:
    """A human-readable aggregate, computed once and reused for every output format."""

    name: str
    title: str
    columns: Sequence[str]
    rows: Sequence[Row]

    @classmethod
    def of(cls, name: str, title: str, df: DataFrame) -> "Report":
        """Collect a bounded result to the driver, such as a top-N list or a row per type or day."""
        return cls(name, title, df.columns, df.collect())

    def as_markdown(self) -> str:
        """Render the report as a Markdown table with a heading."""
        table = [self.columns, ["---"] * len(self.columns), *self.rows]
        lines = (f"| {' | '.join(map(_markdown_cell, cells))} |" for cells in table)
        body = "\n".join(lines) if self.rows else EMPTY_REPORT
        return f"## {self.title}\n\n{body}\n"

    def csv_path(self, output_dir: str) -> str:
        """Return the path of the report's CSV file."""
        return join_path(output_dir, self.name, f"{self.name}.csv")

    def write_csv(self, spark: SparkSession, output_dir: str) -> None:
        """Replace the report directory with one containing a single CSV file with a header.

        Any existing directory is archived, with all its contents, under ``PREVIOUS_REPORTS_DIR``.
        """
        buffer = io.StringIO()
        csv.writer(buffer).writerows([self.columns, *self.rows])
        storage = Storage(spark, output_dir)
        run_id = f"{self.name}-{uuid4().hex}"
        report_dir = join_path(output_dir, self.name)
        staging_dir = join_path(output_dir, f"_{run_id}")
        storage.write_text(
            join_path(staging_dir, f"{self.name}.csv"), buffer.getvalue()
        )
        if storage.exists(report_dir):
            storage.publish(
                report_dir, join_path(output_dir, PREVIOUS_REPORTS_DIR, run_id)
            )
        storage.publish(staging_dir, report_dir)

    def read_csv(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the report's CSV file as string columns and add a 1-based ``line`` number."""
        df = spark.read.csv(
            self.csv_path(output_dir),
            schema=to_ddl(dict.fromkeys(self.columns, "string")),
            header=True,
            escape='"',
            multiLine=True,
        )
        # A multiLine CSV is read as a single partition, so the IDs are consecutive and in row order.
        return df.withColumn("line", (F.monotonically_increasing_id() + 1).cast("int"))


def _markdown_cell(value: object) -> str:
    return (
        "" if value is None else " ".join(str(value).replace("|", r"\|").splitlines())
    )


def deliver_reports(
    spark: SparkSession, reports: Iterable[Report], output_dir: str
) -> None:
    """Print each report, write it as CSV, and combine all reports into ``summary.md``."""
    sections = ["# Analytics Summary\n"]
    for report in reports:
        sections.append(report.as_markdown())
        print(sections[-1])
        report.write_csv(spark, output_dir)
    Storage(spark, output_dir).write_text(
        join_path(output_dir, "summary.md"), "\n".join(sections)
    )
