"""The three data lake zones and their partition layouts.

A streaming file sink tracks its files in a metadata log, so they cannot be replaced in place.
Compacted copies of older files are instead stored next to the zone in *generations*, each named for
the cutoff time before which its source files were written. Readers union them with newer files.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from racklake.functions.clock import calendar_parts, utc_date
from racklake.functions.text import zero_pad
from racklake.operators.columns import union_all
from racklake.schemas import (
    MESSAGE_SCHEMA,
    POSITION_KEY,
    READING_SCHEMA,
    WINDOW_AVERAGE_SCHEMA,
    Schema,
    to_ddl,
)
from racklake.sources.files import Storage, join_path
from racklake.sources.snapshots import Table

_PARTITION_DIGITS = {"year": 4, "month": 2, "day": 2, "hour": 2}
# A small micro-batch writes at most max(cores // CORES_PER_FILE, 1) files per partition directory.
CORES_PER_FILE = 8


class ZoneNotAvailable(RuntimeError):
    """Raised when a requested zone has never been written."""


@dataclass(frozen=True)
class Zone:
    """A Snappy Parquet dataset partitioned as ``<label>=<label_value>/<key>=.../<date parts>``."""

    name: str
    view: str
    columns: Schema
    label: str
    label_value: str
    key: str
    time: str
    calendar: tuple[str, ...]

    @property
    def folders(self) -> list[str]:
        """The partition columns, outermost first."""
        return [self.label, self.key, *self.calendar]

    @property
    def schema(self) -> Schema:
        """The full read schema, including partition columns."""
        return {
            **self.columns,
            self.label: "string",
            **dict.fromkeys(self.calendar, "int"),
        }

    @property
    def table(self) -> Table:
        """The equivalent snapshot store table, with the same schema and partitioning."""
        digits = {name: _PARTITION_DIGITS[name] for name in self.calendar}
        return Table(self.name, self.schema, tuple(self.folders), digits)

    def path(self, lake_root: str) -> str:
        """Return the zone's directory under ``lake_root``."""
        return join_path(lake_root, self.name)

    def widened(self, extra_columns: Schema) -> "Zone":
        """Return a copy with extra columns, which read as null from files that lack them."""
        return replace(self, columns={**self.columns, **extra_columns})

    def with_folders(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns, zero-padded so that directory names sort chronologically."""
        parts = calendar_parts(self.time)
        padded = {
            name: zero_pad(parts[name], _PARTITION_DIGITS[name])
            for name in self.calendar
        }
        return rows.withColumns({self.label: F.lit(self.label_value), **padded})

    def folder_name(self) -> Column:
        """Build each row's unescaped partition path, relative to the zone root."""
        string_formats = [f"{name}=%s" for name in (self.label, self.key)]
        date_formats = [
            f"{name}=%0{_PARTITION_DIGITS[name]}d" for name in self.calendar
        ]
        return F.format_string("/".join(string_formats + date_formats), *self.folders)

    def readings_per_row(self) -> Column:
        """Return the number of messages or readings that each row represents."""
        return (
            F.col("observation_count")
            if "observation_count" in self.columns
            else F.lit(1)
        )

    def stream_writer(self, rows: DataFrame, lake_root: str) -> DataStreamWriter:
        """Build a stream writer that appends exactly once, with few files per partition.

        Each micro-batch is rebalanced according to its size, so large partitions from a backlog are
        split across as many tasks as needed.
        """
        spark = rows.sparkSession
        path = self.path(lake_root)
        has_rows = Storage(spark, path).exists(
            join_path(path, f"{self.label}={self.label_value}")
        )
        if has_rows and not self.belongs_to_stream(spark, lake_root):
            raise ValueError(
                f"{path} was written by batches; a stream would hide their files"
            )
        rows = self.with_folders(rows)
        if set(POSITION_KEY) <= set(rows.columns):
            cores = spark.sparkContext.defaultParallelism
            bucket = F.pmod(
                F.xxhash64(*POSITION_KEY), F.lit(max(cores // CORES_PER_FILE, 1))
            )
            num_partitions = max(
                cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
            rows = (
                rows.withColumn("_bucket", bucket)
                .hint("rebalance", num_partitions, *self.folders, "_bucket")
                .drop("_bucket")
            )
        writer = rows.writeStream.format("parquet").partitionBy(*self.folders)
        return writer.options(path=path, compression="snappy")

    def belongs_to_stream(self, spark: SparkSession, lake_root: str) -> bool:
        """Return whether the zone's files are tracked by a streaming sink's metadata log."""
        return Storage(spark, lake_root).exists(
            join_path(self.path(lake_root), "_spark_metadata")
        )

    def generation_path(self, lake_root: str, cutoff_ms: int) -> str:
        """Return the directory of the compacted generation with the given cutoff time."""
        return join_path(lake_root, f"{self.name}_compacted", f"before={cutoff_ms}")

    def generations(self, spark: SparkSession, lake_root: str) -> list[int]:
        """Return the cutoff times of the zone's generations in ascending order."""
        root = join_path(lake_root, f"{self.name}_compacted")
        names = Storage(spark, root).partition_folders(root, ["before"])
        return sorted(int(name.partition("=")[2]) for name in names)

    def write(self, rows: DataFrame, lake_root: str, append: bool = False) -> None:
        """Write a batch as a new zone, or append it to an existing batch-written zone.

        Rebalancing writes one file per small partition and splits large ones across tasks.
        """
        rebalanced = self.with_folders(rows).hint("rebalance", self.key, *self.calendar)
        self._save(rebalanced, lake_root, "append" if append else "errorifexists")

    def write_as_partitioned(self, rows: DataFrame, lake_root: str) -> None:
        """Write a new zone with one file per output directory and Spark partition of ``rows``."""
        self._save(self.with_folders(rows), lake_root, "errorifexists")

    def _save(self, rows: DataFrame, lake_root: str, mode: str) -> None:
        path = self.path(lake_root)
        if self.belongs_to_stream(rows.sparkSession, lake_root):
            raise ValueError(
                f"{path} belongs to a stream; its readers would not see batch files"
            )
        rows.write.parquet(path, mode, partitionBy=self.folders, compression="snappy")

    def as_stored(self, spark: SparkSession, lake_root: str) -> "Zone":
        """Return the zone with the merged schema of all its stored files."""
        if not self.read(spark, lake_root).take(1):
            return self
        stored = spark.read.parquet(self.path(lake_root), mergeSchema=True).drop(
            *self.folders
        )
        return replace(self, columns={**dict(stored.dtypes), self.key: "string"})

    def exists(self, spark: SparkSession, lake_root: str) -> bool:
        """Return whether the zone has been written, even if it is empty."""
        return Storage(spark, lake_root).exists(self.path(lake_root))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the zone's schema."""
        return spark.read.schema(to_ddl(self.schema)).parquet()

    def read(self, spark: SparkSession, lake_root: str) -> DataFrame:
        """Read the zone with its declared schema, or raise :class:`ZoneNotAvailable`."""
        return union_all(self.scans(spark, lake_root))

    def scans(self, spark: SparkSession, lake_root: str) -> list[DataFrame]:
        """Return one DataFrame per generation, followed by one for the uncompacted files."""
        path = self.path(lake_root)
        if not self.exists(spark, lake_root):
            raise ZoneNotAvailable(f"The {self.name} zone is not available at {path}")
        cutoffs = self.generations(spark, lake_root)
        live = self._scan(spark, path)
        if cutoffs:
            live = live.filter(
                F.unix_millis("_metadata.file_modification_time") >= cutoffs[-1]
            )
        return [
            *(self._scan(spark, self.generation_path(lake_root, ts)) for ts in cutoffs),
            live,
        ]

    def _scan(self, spark: SparkSession, path: str) -> DataFrame:
        df = spark.read.schema(to_ddl(self.schema)).parquet(path)
        # Partition paths encode empty strings and nulls alike, and keys are never null.
        return df.withColumn(self.key, F.coalesce(self.key, F.lit(""))).select(
            *self.schema
        )


RAW = Zone(
    name="raw",
    view="raw_messages",
    columns=MESSAGE_SCHEMA,
    label="source",
    label_value="kafka",
    key="topic",
    time="ingestion_time",
    calendar=("year", "month", "day", "hour"),
)
CURATED = Zone(
    name="curated",
    view="curated_readings",
    columns=READING_SCHEMA,
    label="domain",
    label_value="iot",
    key="sensor_type",
    time="event_time",
    calendar=("year", "month", "day"),
)
CONSUMPTION = Zone(
    name="consumption",
    view="sensor_averages",
    columns=WINDOW_AVERAGE_SCHEMA,
    label="use_case",
    label_value="sensor_averages",
    key="sensor_type",
    time="window_start",
    calendar=("year", "month"),
)
ZONES = (RAW, CURATED, CONSUMPTION)


def register_views(spark: SparkSession, lake_root: str) -> list[str]:
    """Register each existing zone as a temporary SQL view and return the view names."""
    zones = [zone for zone in ZONES if zone.exists(spark, lake_root)]
    if not zones:
        raise ZoneNotAvailable(f"No zone is available at {lake_root}")
    for zone in zones:
        zone.read(spark, lake_root).createOrReplaceTempView(zone.view)
    return [zone.view for zone in zones]


def filter_measured_since(readings: DataFrame, start: Column) -> DataFrame:
    """Return the readings with an ``event_time`` at or after ``start``.

    The optimizer cannot infer that partitions derive from ``event_time``, so for curated readings
    the predicate is repeated on the partition columns to enable partition pruning.
    """
    recent = readings.filter(F.col("event_time") >= start)
    if set(CURATED.calendar) <= set(readings.columns):
        return recent.filter(F.make_date(*CURATED.calendar) >= utc_date(start))
    return recent
