"""A fake data source that emulates the Kafka connector for a synthetic topic, without a broker."""

import json
import pickle
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

OLD_MESSAGES = {"0": 1_000, "1": 3}


def register_fake_broker(spark, storage_dir: Path, capacity: int | None = None) -> str:
    """Register the data source with the session and return its format name.

    Messages published to the ``racks`` topic are persisted in ``storage_dir``. If ``capacity`` is
    set, the broker accepts that many new messages and then fails.
    """
    initial_counts = OLD_MESSAGES
    format_name = f"broker_{uuid4().hex}"
    published_path = storage_dir / "published.pickle"

    def load_published_records():
        return (
            pickle.loads(published_path.read_bytes()) if published_path.exists() else []
        )

    def load_partitions():
        def make_initial_record(offset):
            return (
                None,
                json.dumps({"sensor": "humidity", "timestamp": -offset}).encode(),
                None,
            )

        records_by_partition = {
            partition: list(map(make_initial_record, range(count)))
            for partition, count in initial_counts.items()
        }
        for record in load_published_records():
            records_by_partition[str(len(record[0]) % 2)].append(record)
        return records_by_partition

    def get_end_offsets():
        return {
            "racks": {
                partition: len(records)
                for partition, records in load_partitions().items()
            }
        }

    def read_records(start_offsets, end_offsets):
        records_by_partition = load_partitions()
        for partition, end in end_offsets["racks"].items():
            for offset in range(start_offsets.get("racks", {}).get(partition, 0), end):
                yield *records_by_partition[partition][offset], "racks", int(
                    partition
                ), offset, datetime.now(UTC)

    class Reader(DataSourceReader):
        def __init__(self, start_offsets, end_offsets):
            self.starts = start_offsets
            self.ends = end_offsets

        def read(self, partition):
            return read_records(self.starts, self.ends)

    class StreamReader(SimpleDataSourceStreamReader):
        def __init__(self, start_offsets):
            self.starts = start_offsets

        def initialOffset(self):
            return self.starts

        def read(self, start):
            return iter(list(read_records(start, get_end_offsets()))), get_end_offsets()

        def readBetweenOffsets(self, start, end):
            return read_records(start, end)

    class Writer(DataSourceWriter):
        def write(self, rows):
            message = WriterCommitMessage()
            message.records = [
                (row.key.encode(), row.value.encode(), [*map(tuple, row.headers)])
                for row in rows
            ]
            return message

        def commit(self, messages):
            # Commit tasks in reverse so that a key split across tasks loses its ordering.
            records = load_published_records() + [
                record for message in reversed(messages) for record in message.records
            ]
            published_path.write_bytes(pickle.dumps(records[:capacity]))
            if records[:capacity] != records:
                raise ConnectionError("The broker is down")

    class FakeBroker(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return (
                "key binary, value binary, headers array<struct<key: string, value: binary>>, "
                "topic string, partition int, offset bigint, timestamp timestamp"
            )

        def offsets(self, option):
            offset_spec = self.options.get(option, "latest")
            named_offsets = {"earliest": {}, "latest": get_end_offsets()}
            return (
                named_offsets[offset_spec]
                if offset_spec in named_offsets
                else json.loads(offset_spec)
            )

        def reader(self, schema):
            end_offsets = self.offsets("endingOffsets")["racks"]
            if "assign" in self.options:
                assigned_partitions = map(
                    str, json.loads(self.options["assign"])["racks"]
                )
                end_offsets = {
                    partition: end_offsets[partition]
                    for partition in assigned_partitions
                }
            return Reader(self.offsets("startingOffsets"), {"racks": end_offsets})

        def simpleStreamReader(self, schema):
            return StreamReader(self.offsets("startingOffsets"))

        def writer(self, schema, overwrite):
            return Writer()

    spark.dataSource.register(FakeBroker)
    return format_name
