"""Tests for snapshot stores, message logs, the load generator and scratch directories."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from racklake.operators.curation import valid_readings
from racklake.plans.intake.outbox import publish_outbox
from racklake.plans.intake.receipts import RECEIPTS, DeliveryFailed, deliver_outbox
from racklake.plans.serving.lookups import get_latest_messages
from racklake.plans.topic.inspection import get_head_messages
from racklake.sources import snapshots, topics
from racklake.sources.generator import VALUE_RANGES, generate_outbox
from racklake.sources.snapshots import SnapshotStore, Table, folder_of_file
from racklake.sources.tables import literal_table, read_messages
from racklake.sources.topics import (
    FolderLog,
    KafkaLog,
    to_messages,
    open_log,
    replay_in_batches,
)
from racklake.sources.workspace import new_scratch_path, get_shared_dir
from racklake.sources.zones import RAW
from racklake.streaming.zone_ingest import ingest_available_messages
from tests.compare import assert_same_rows
from tests.fake_broker import register_fake_broker
from tests.rows import MINUTE, NEW_YEAR_MS, make_input_df, from_epoch_ms, message

COUNTS_TABLE = Table("tally", {"name": "string", "number": "bigint"}, ("name",))
NAMES = ["plain", "", "a/b=c", "100%25 {x}*", "01", "a+b, c"]


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "a store"))


def tally(spark, names, count):
    return literal_table(spark, COUNTS_TABLE.schema, [(name, count) for name in names])


def add_up(stored, changes):
    return stored.union(changes).groupBy("name").agg(F.sum("number").alias("number"))


def test_upsert_rewrites_only_affected_partitions_with_special_characters(spark, store):
    for version, names in enumerate([NAMES, *([name] for name in NAMES)], start=1):
        draft = store.draft()
        draft.upsert(COUNTS_TABLE, tally(spark, names, 1), add_up)
        assert (
            draft.commit("change", version).version == store.latest_version() == version
        )
    assert_same_rows(store.read(COUNTS_TABLE), [(name, 2) for name in NAMES])
    assert_same_rows(
        store.snapshot(1).read(COUNTS_TABLE), [(name, 1) for name in NAMES]
    )
    assert len(store.snapshot(1).read(COUNTS_TABLE, {("a/b=c",)}).inputFiles()) == 1


def test_uncommitted_changes_are_visible_only_to_draft(spark, store):
    draft = store.draft()
    draft.append(COUNTS_TABLE, tally(spark, NAMES, 1))
    draft.drop(COUNTS_TABLE, {("",)})
    assert (draft.read(COUNTS_TABLE).count(), store.read(COUNTS_TABLE).count()) == (
        len(NAMES) - 1,
        0,
    )


def test_small_appends_trigger_tiered_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(snapshots, "WRITES_PER_MERGE", 3)
    for i in range(9):
        draft = store.draft()
        draft.append(COUNTS_TABLE, tally(spark, ["a"], i))
        draft.commit("append", i)
    dir_counts = [
        len(store.snapshot(version).folders(COUNTS_TABLE)) for version in range(1, 10)
    ]
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1]
    assert_same_rows(store.read(COUNTS_TABLE), [("a", i) for i in range(9)])
    assert store.snapshot(2).read(COUNTS_TABLE).count() == 2


def test_compaction_preserves_zero_padded_partition_paths(spark, store, monkeypatch):
    monkeypatch.setattr(snapshots, "WRITES_PER_MERGE", 2)
    draft = store.draft()
    for offset in range(2):
        messages_df = make_input_df(spark, "sensor_messages", [message(offset, None)])
        draft.append(RAW.table, RAW.with_folders(messages_df))
    (partition_dir,) = draft.folders(RAW.table)
    assert partition_dir.endswith(
        "/source=kafka/topic=racks/year=2026/month=01/day=01/hour=00"
    )
    assert (
        draft.read(RAW.table, RAW.table.partitions_of(draft.read(RAW.table))).count()
        == 2
    )


def test_only_replaced_partitions_expire(spark, store):
    for names in (["kept", "replaced"], ["replaced"]):
        draft = store.draft()
        draft.replace_partitions(COUNTS_TABLE, tally(spark, names, len(names)))
        draft.commit("change", draft.version)
    assert store.expired_folders(COUNTS_TABLE, oldest_needed=1) == []
    (expired_dir,) = store.expired_folders(COUNTS_TABLE, oldest_needed=2)
    assert Path(expired_dir).name == "name=replaced"
    assert_same_rows(spark.read.parquet(expired_dir), [(2,)])


def test_file_path_resolves_to_partition_dir_with_special_characters(spark, store):
    draft = store.draft()
    draft.append(COUNTS_TABLE, tally(spark, NAMES, 1))
    dirs_df = draft.read(COUNTS_TABLE).select(
        folder_of_file(F.col("_metadata.file_path"))
    )
    assert_same_rows(dirs_df, zip(draft.folders(COUNTS_TABLE)))


def test_second_concurrent_commit_fails(spark, store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.commit("one")
    with pytest.raises(FileExistsError):
        second_draft.commit("other")
    assert store.snapshot().label == "one"


def test_kafka_records_are_converted_to_messages(spark):
    records_df = spark.createDataFrame(
        [
            ("é".encode(), b"", "racks", 2, 2**40, from_epoch_ms(0), 0),
            (None, None, "t", 0, 0, from_epoch_ms(0), 0),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    assert_same_rows(
        to_messages(records_df),
        [
            ("racks", 2, 2**40, "é", "", from_epoch_ms(0)),
            ("t", 0, 0, None, None, from_epoch_ms(0)),
        ],
    )


def test_kafka_reads_from_earliest_offset_without_failing_on_data_loss():
    options = open_log("kafka://one:9092,two:9092").read_options("racks", min_tasks=12)
    assert options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "racks",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "12",
    }


def test_lookup_fetches_only_kafka_topic_tail(spark, tmp_path):
    log = KafkaLog("unused:9092", connector=register_fake_broker(spark, tmp_path))
    tail_df = log.read_end(spark, "racks", 200)
    stats_df = tail_df.groupBy("partition_id").agg(
        F.min("message_offset"), F.count("*")
    )
    assert_same_rows(stats_df, [(0, 800, 200), (1, 0, 3)])
    latest_df = get_latest_messages(tail_df.filter("partition_id = 0")).select(
        "sensor_type", "message_offset"
    )
    assert_same_rows(latest_df, [("humidity", 800)])


def test_kafka_topic_is_archived_from_earliest_offset(spark, tmp_path):
    log = KafkaLog("unused:9092", connector=register_fake_broker(spark, tmp_path))
    ingest_available_messages(spark, log, str(tmp_path), [RAW])
    counts_df = RAW.read(spark, str(tmp_path)).groupBy("topic", "partition_id").count()
    assert_same_rows(counts_df, [("racks", 0, 1_000), ("racks", 1, 3)])
    assert log.read_next(spark, "racks", seconds=0).isEmpty()


@pytest.mark.parametrize("count", [2, 1_001])
def test_kafka_preview_fetches_only_requested_message_count(spark, tmp_path, count):
    log = KafkaLog("unused:9092", connector=register_fake_broker(spark, tmp_path))
    fetched_df = log.read_start(spark, "racks", count)
    assert fetched_df.count() == count
    head_df = get_head_messages(fetched_df, count).select(
        "place", "partition_id", "message_offset"
    )
    assert_same_rows(head_df, [(i + 1, *divmod(i, 1_000)) for i in range(count)])


def sparse_outbox(spark):
    outbox_df = generate_outbox(
        spark, 100, topic="racks", span_minutes=1, end_ms=NEW_YEAR_MS
    )
    return outbox_df.withColumn(
        "send_id", (F.col("send_id") - 50) * 2**57
    ).repartition(7)


def assert_each_key_in_order(log, spark):
    sent_df = (
        log.read(spark, "racks")
        .filter("message_key IS NOT NULL")
        .orderBy("message_offset")
    )
    rows = sent_df.collect()
    assert len(rows) == 100
    for sensor in VALUE_RANGES:
        times = [
            json.loads(row.raw_json)["timestamp"]
            for row in rows
            if row.message_key == sensor
        ]
        assert times == sorted(set(times))
    return sent_df


def test_kafka_publish_uses_fixed_batches_keeps_key_order_and_returns_offsets(
    spark, tmp_path
):
    log = KafkaLog(
        "unused:9092", wave_size=40, connector=register_fake_broker(spark, tmp_path)
    )
    published_df = publish_outbox(sparse_outbox(spark), log)
    batch_sizes_df = published_df.groupBy(
        F.regexp_extract(F.input_file_name(), "(.*)/", 1)
    ).count()
    assert_same_rows(batch_sizes_df.select("count"), [(40,), (40,), (20,)])
    topic_df = assert_each_key_in_order(log, spark).drop("ingestion_time")
    assert_same_rows(published_df.select(*topic_df.columns), topic_df)


def test_retry_after_broker_failure_skips_delivered_messages(spark, tmp_path, store):
    failing_log, healthy_log = (
        KafkaLog(
            "unused:9092",
            wave_size=60,
            connector=register_fake_broker(spark, tmp_path, capacity),
        )
        for capacity in (75, None)
    )
    with pytest.raises(DeliveryFailed, match="The broker is down"):
        deliver_outbox(sparse_outbox(spark), failing_log, store)
    assert store.read(RECEIPTS).count() == 75
    counts_df = (
        deliver_outbox(sparse_outbox(spark), healthy_log, store)
        .groupBy("attempt")
        .count()
    )
    assert_same_rows(counts_df, [(1, 75), (2, 25)])
    assert_each_key_in_order(healthy_log, spark)


def test_folder_log_appends_after_last_offset(spark, tmp_path):
    log = FolderLog(str(tmp_path / "log"))
    first, second = (
        publish_outbox(generate_outbox(spark, 5), log).collect() for _ in range(2)
    )
    assert sorted(row.message_offset for row in first) == [0, 1, 2, 3, 4]
    assert sorted(row.message_offset for row in second) == [5, 6, 7, 8, 9]
    assert log.read(spark).select("message_key", "partition_id").distinct().count() == 3


def test_polling_folder_log_returns_only_new_messages(spark, tmp_path, monkeypatch):
    def append_message(offset):
        log.extend(make_input_df(spark, "sensor_messages", [message(offset, None)]))

    log = FolderLog(str(tmp_path / "a log"))
    append_message(1)
    monkeypatch.setattr(
        topics, "time", SimpleNamespace(sleep=lambda seconds: append_message(2))
    )
    assert_same_rows(log.read_next(spark, "racks", 15).select("message_offset"), [(2,)])


def test_replay_delivers_each_message_once_across_micro_batches(
    spark, data_dirs, tmp_path
):
    messages_df = read_messages(spark, data_dirs["sf0.001"])
    writer = (
        replay_in_batches(messages_df, 3)
        .stream(spark)
        .writeStream.trigger(availableNow=True)
    )
    query = writer.start(
        str(tmp_path / "copy"), checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert len(query.recentProgress) in (2, 3)
    assert_same_rows(spark.read.parquet(str(tmp_path / "copy")), messages_df)


def test_generated_readings_are_valid_with_every_tenth_anomalous(spark, tmp_path):
    outbox_df = generate_outbox(
        spark, 1_000, seed=5, span_minutes=15, end_ms=NEW_YEAR_MS
    )
    readings_df = valid_readings(
        publish_outbox(outbox_df, FolderLog(str(tmp_path / "log")))
    )
    assert_same_rows(
        readings_df.groupBy("sensor_type").agg(F.count("*"), F.count_if("is_anomaly")),
        [("temperature", 334, 34), ("humidity", 333, 33), ("pressure", 333, 33)],
    )
    rows = outbox_df.collect()
    assert [row.send_id for row in rows if row.anomaly] == list(range(0, 1_000, 10))
    assert (rows[0].timestamp_ms, rows[-1].timestamp_ms) == (
        NEW_YEAR_MS - 15 * MINUTE,
        NEW_YEAR_MS,
    )
    assert all(row.value == round(row.value, 2) for row in rows)
    for sensor, ranges in VALUE_RANGES.items():
        values = [row.value for row in rows if row.sensor == sensor]
        range_counts = [
            sum(low <= value <= high for value in values) for low, high in ranges
        ]
        assert all(range_counts) and sum(range_counts) == len(values)


def test_generated_values_are_deterministic_per_seed(spark):
    base_df, same_seed_df, other_seed_df = (
        generate_outbox(spark, 30, seed=seed).select("value") for seed in (1, 1, 2)
    )
    assert base_df.collect() == same_seed_df.collect() != other_seed_df.collect()


@pytest.mark.parametrize("arguments", [{"count": 0}, {"span_minutes": -1}])
def test_generator_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        generate_outbox(spark, **arguments)


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
