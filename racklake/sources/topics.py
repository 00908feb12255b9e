"""Message topics backed by Kafka or by a directory of Parquet files.

Both backends return the same schema (``schemas.MESSAGE_SCHEMA``), so every job runs on either.
"""

import json
import math
import time
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.clock import utc_date
from racklake.operators.columns import union_all
from racklake.operators.joins import Lookup, join_lookup
from racklake.operators.ordered import with_rank
from racklake.operators.task_sizes import bytes_per_task
from racklake.schemas import MESSAGE_SCHEMA, TOPIC_PARTITION, to_ddl
from racklake.sources.files import Storage
from racklake.sources.tables import table_path
from racklake.sources.workspace import new_scratch_path, written

DEFAULT_TOPIC = "sensor-events"
# Header a publisher uses to identify its own messages, formatted as "<publisher id>:<send order>".
SEND_HEADER = "send_id"

# Topic -> partition -> offset, in the format the Kafka connector accepts and reports.
Offsets = dict[str, dict[str, int]]

# Producer settings: wait for all replicas, and retry without reordering.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.max.in.flight.requests.per.connection": "1",
    "kafka.linger.ms": "20",
    "kafka.batch.size": "32768",
}

_KAFKA_COLUMNS = {
    "partition": "partition_id",
    "offset": "message_offset",
    "key": "message_key",
    "value": "raw_json",
    "timestamp": "ingestion_time",
}


def to_messages(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast Kafka or stored records to the message schema. Key and payload may be text or UTF-8 bytes."""
    renamed = records.withColumnsRenamed(_KAFKA_COLUMNS)
    return renamed.select(
        *(F.col(name).cast(dtype) for name, dtype in MESSAGE_SCHEMA.items()),
        *extra_cols,
    )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed message log. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    bootstrap_servers: str
    max_offsets_per_batch: int | None = None
    wave_size: int = 5_000_000
    connector: str = "kafka"

    def read_options(self, topic: str | None, min_tasks: int) -> dict[str, str]:
        """Build source options that start at the earliest offset and skip expired offsets."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": topic or DEFAULT_TOPIC,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # Keying by sensor type skews messages into a few partitions; split them across tasks.
            "minPartitions": str(min_tasks),
        }

    def stream(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        """Stream a topic from its earliest offset."""
        options = self.read_options(topic, spark.sparkContext.defaultParallelism)
        if self.max_offsets_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_batch)
        return to_messages(spark.readStream.load(format=self.connector, **options))

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        """Read a topic's retained messages without affecting consumer group offsets."""
        options = self.read_options(topic, spark.sparkContext.defaultParallelism)
        return to_messages(spark.read.load(format=self.connector, **options))

    def read_start(
        self, spark: SparkSession, topic: str | None, count: int
    ) -> DataFrame:
        """Fetch only the first ``count`` messages of each topic, ordered by partition and offset.

        A single task reads each partition in order and stops at the limit, regardless of offset
        gaps. The next partition is read only if more messages are needed.
        """
        options = self.read_options(topic, 1)
        dfs = [_read_files(spark)]
        del options["subscribe"]
        for name, partitions in self._end_offsets(spark, topic).items():
            remaining = count
            for partition in sorted(map(int, partitions)):
                if remaining > 0:
                    options["assign"] = json.dumps({name: [partition]})
                    records = spark.read.load(format=self.connector, **options)
                    dfs.append(written(to_messages(records.limit(remaining))))
                    remaining -= dfs[-1].count()
        return union_all(dfs)

    def read_end(
        self, spark: SparkSession, topic: str | None, offsets: int
    ) -> DataFrame:
        """Read at least the last ``offsets`` offsets per partition, skipping earlier messages."""
        ends = self._end_offsets(spark, topic)
        starts = {
            name: {
                partition: max(end - offsets, 0)
                for partition, end in partitions.items()
            }
            for name, partitions in ends.items()
        }
        return to_messages(self._records_between(spark, topic, starts, ends))

    def read_next(
        self, spark: SparkSession, topic: str | None, seconds: float
    ) -> DataFrame:
        """Wait for ``seconds`` and return the messages that arrived during that interval."""
        starts = self._end_offsets(spark, topic)
        time.sleep(seconds)
        return to_messages(self._records_since(spark, topic, starts))

    def _end_offsets(self, spark: SparkSession, topic: str | None) -> Offsets:
        # A stream started at "latest" reports the end offsets without fetching any messages.
        options = {**self.read_options(topic, 1), "startingOffsets": "latest"}
        query = (
            spark.readStream.load(format=self.connector, **options)
            .writeStream.trigger(availableNow=True)
            .start(
                format="noop", checkpointLocation=new_scratch_path(spark, "topic-end")
            )
        )
        query.awaitTermination()
        return json.loads(query.lastProgress.json)["sources"][0]["endOffset"]

    def _records_since(
        self, spark: SparkSession, topic: str | None, earlier: Offsets
    ) -> DataFrame:
        ends = self._end_offsets(spark, topic)
        starts = {
            name: {
                partition: earlier.get(name, {}).get(partition, 0)
                for partition in partitions
            }
            for name, partitions in ends.items()
        }
        return self._records_between(spark, topic, starts, ends)

    def _records_between(
        self, spark: SparkSession, topic: str | None, starts: Offsets, ends: Offsets
    ) -> DataFrame:
        options = self.read_options(topic, 1)
        options.update(
            startingOffsets=json.dumps(starts), endingOffsets=json.dumps(ends)
        )
        return spark.read.load(format=self.connector, includeHeaders=True, **options)

    def publish_in_waves(self, outgoing: DataFrame) -> Iterator[DataFrame]:
        """Publish ``topic, message_key, raw_json, send_order`` rows and yield the stored messages.

        Kafka only guarantees ordering per producer, so a key must be sent by one task at a time.
        Batches of ``wave_size`` rows limit how much a task sorts and resends. The connector does
        not report assigned offsets, so each batch is read back and identified by its headers. If a
        batch fails, its delivered messages are yielded before the exception is raised.
        """
        spark = outgoing.sparkSession
        ranked = written(with_rank(outgoing, [], "send_order"))
        count, topics = ranked.agg(
            F.count("*"), F.concat_ws(",", F.collect_set("topic"))
        ).first()
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **KAFKA_PRODUCER_OPTIONS,
        }
        if not count:
            yield _read_files(spark).withColumn(
                "send_order", F.lit(None).cast("bigint")
            )
        for start_rank in range(0, count, self.wave_size):
            prefix = f"{uuid4().hex}:"
            starts = self._end_offsets(spark, topics)
            send_id = F.concat(F.lit(prefix), "send_order").cast("binary")
            header = F.struct(F.lit(SEND_HEADER).alias("key"), send_id.alias("value"))
            records = (
                ranked.filter(
                    F.col("rank").between(start_rank, start_rank + self.wave_size - 1)
                )
                .repartition("topic", "message_key")
                .sortWithinPartitions("send_order")
                .select("topic", "message_key", "raw_json", F.array(header))
                .toDF("topic", "key", "value", "headers")
            )
            try:
                records.write.save(format=self.connector, mode="append", **options)
            finally:
                yield written(
                    _get_messages_by_send_id(
                        prefix, self._records_since(spark, topics, starts)
                    )
                )


def _get_messages_by_send_id(prefix: str, records: DataFrame) -> DataFrame:
    """Filter messages by send ID prefix, deduplicating task retries by lowest offset."""
    headers = F.filter("headers", lambda header: header["key"] == SEND_HEADER)
    send_id = F.get(headers, 0)["value"].cast("string")
    matched = records.filter(send_id.startswith(prefix))
    matched = matched.withColumn(
        "send_order", F.substring_index(send_id, ":", -1).cast("bigint")
    )
    first_message = F.min_by(F.struct(*MESSAGE_SCHEMA), "message_offset").alias("first")
    deduplicated = (
        to_messages(matched, "send_order").groupBy("send_order").agg(first_message)
    )
    return deduplicated.select("first.*", "send_order")


@dataclass(frozen=True)
class FolderLog:
    """A message log in a Parquet file or directory, for replays, tests and brokerless sites."""

    path: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        """Stream the files, oldest first. Includes all topics if ``topic`` is None."""
        reader = spark.readStream.schema(to_ddl(MESSAGE_SCHEMA)).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        storage = Storage(spark, self.path)
        if not storage.exists(self.path):
            raise FileNotFoundError(f"There is no message log at {self.path}")
        if not storage.is_file(self.path):
            return _filter_by_topic(reader.parquet(self.path), topic)
        # The file stream source only accepts a single file when its path is a glob pattern.
        parent, slash, name = self.path.rpartition("/")
        return _filter_by_topic(reader.parquet(f"{parent}{slash}{{{name}}}"), topic)

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        """Read the currently stored messages. Includes all topics if ``topic`` is None."""
        return _filter_by_topic(_read_files(spark, self.path), topic)

    def read_start(
        self, spark: SparkSession, topic: str | None, count: int
    ) -> DataFrame:
        """Return all messages, not just the first ``count``; offset filters can be pushed down."""
        return self.read(spark, topic)

    def read_end(
        self, spark: SparkSession, topic: str | None, offsets: int
    ) -> DataFrame:
        """Return all messages, not just the last ``offsets``; offset filters can be pushed down."""
        return self.read(spark, topic)

    def read_next(
        self, spark: SparkSession, topic: str | None, seconds: float
    ) -> DataFrame:
        """Wait for ``seconds`` and return the messages that arrived during that interval."""
        end_offsets = Lookup.of(self._partition_ends(spark))
        time.sleep(seconds)
        messages = end_offsets.join(self.read(spark, topic), TOPIC_PARTITION, "left")
        is_old = F.col("message_offset") < F.col("next_offset")
        return messages.filter(~is_old.eqNullSafe(True)).select(*MESSAGE_SCHEMA)

    def extend(self, messages: DataFrame) -> None:
        """Append messages that already have partitions and offsets, e.g. when replaying a log.

        Row groups are not splittable, so each is sized to roughly one task's input.
        """
        writer = messages.write.option(
            "parquet.block.size", bytes_per_task(messages.sparkSession)
        )
        writer.parquet(self.path, mode="append")

    def publish_in_waves(self, outgoing: DataFrame) -> Iterator[DataFrame]:
        """Append ``topic, message_key, raw_json, send_order`` rows and yield the stored messages.

        All rows are written in one batch and hash-partitioned by key within their topic. A new
        topic has only partition 0. Offsets continue contiguously within each partition, in send
        order. Concurrent publishers are unsupported.
        """
        spark = outgoing.sparkSession
        publisher_id = uuid4().hex
        ranked = with_rank(
            self._with_partition_end(outgoing), TOPIC_PARTITION, "send_order"
        )
        metadata_cols = {
            "message_offset": F.col("next_offset") + F.col("rank"),
            "ingestion_time": F.current_timestamp(),
            "publisher": F.lit(publisher_id),
        }
        messages = ranked.withColumns(metadata_cols).select(
            *MESSAGE_SCHEMA, "send_order", "publisher"
        )
        self.extend(messages)
        stored = spark.read.schema(messages.schema).parquet(
            self.path, recursiveFileLookup=True
        )
        yield stored.filter(F.col("publisher") == publisher_id).drop("publisher")

    def _partition_ends(self, spark: SparkSession) -> DataFrame:
        next_offset = (F.max("message_offset") + 1).alias("next_offset")
        return self.read(spark).groupBy(*TOPIC_PARTITION).agg(next_offset)

    def _with_partition_end(self, outgoing: DataFrame) -> DataFrame:
        """Add the ``partition_id`` of each row's key, and that partition's ``next_offset``."""
        spark = outgoing.sparkSession
        fields = ["partition_id", "next_offset"]
        end = F.struct(
            F.lit(0).alias(fields[0]), F.lit(0).cast("bigint").alias(fields[1])
        )
        if not Storage(spark, self.path).exists(self.path):
            return outgoing.withColumns({name: end[name] for name in fields})
        sorted_ends = F.sort_array(F.collect_list(F.struct(*fields))).alias("ends")
        end_offsets = self._partition_ends(spark).groupBy("topic").agg(sorted_ends)
        end = F.coalesce(
            F.get("ends", F.pmod(F.hash("message_key"), F.size("ends"))), end
        )
        joined = join_lookup(outgoing, end_offsets, ["topic"], "left")
        return joined.withColumns({name: end[name] for name in fields}).drop("ends")


MessageLog = KafkaLog | FolderLog


def _read_files(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(
        *paths, recursiveFileLookup=True
    )


def _filter_by_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    return messages if topic is None else messages.filter(F.col("topic") == topic)


def publish(outgoing: DataFrame, log: MessageLog) -> DataFrame:
    """Publish all batches and return the messages with partition, offset and ``send_order``."""
    return union_all(log.publish_in_waves(outgoing))


def open_log(address: str, batch_size: int | None = None) -> MessageLog:
    """Open a Kafka log for ``kafka://host:port[,host:port]``, or a Parquet log for any other path.

    ``batch_size`` is the maximum number of Kafka offsets or Parquet files per micro-batch.
    """
    if address.startswith("kafka://"):
        return KafkaLog(
            address.removeprefix("kafka://"), max_offsets_per_batch=batch_size
        )
    return FolderLog(address, files_per_batch=batch_size)


def open_retained_log(data_dir: str) -> FolderLog:
    """Open the data directory's ``sensor_messages`` table as a log for streaming."""
    return FolderLog(table_path(data_dir, "sensor_messages"))


def replay_in_batches(messages: DataFrame, max_batches: int) -> FolderLog:
    """Copy messages to a new log that streams them in at most ``max_batches`` micro-batches."""
    spark = messages.sparkSession
    path = new_scratch_path(spark, "replay")
    by_day = messages.withColumn("arrival_day", utc_date("ingestion_time"))
    by_day.write.parquet(path, partitionBy="arrival_day")
    file_count = (
        _read_files(spark, path).select("_metadata.file_path").distinct().count()
    )
    return FolderLog(path, files_per_batch=math.ceil(file_count / max_batches))
