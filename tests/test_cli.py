"""End-to-end CLI tests, from data generation to reports and lookups."""

import json
import shlex

import pytest

from racklake.cli import main
from racklake.sources.snapshots import SnapshotStore
from racklake.sources.tables import read_messages
from racklake.sources.zones import CONSUMPTION, CURATED, RAW


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> list[dict]:
        main(shlex.split(command), spark)
        stdout_lines = capsys.readouterr().out.splitlines()
        return [json.loads(line) for line in stdout_lines if line.startswith("{")]

    return run_command


def test_end_to_end_from_generation_to_lookups(run, tmp_path):
    log = f"--log {tmp_path}/log"
    lake = f"--lake-root {tmp_path}/lake"
    assert len(run(f"generate {log} --count 4 --dry-run")) == 4
    (summary,) = run(f"generate {log} --count 90 --span-minutes 15")
    assert [counts["sent"] for counts in summary["per_sensor"]] == [30] * 3
    assert (summary["delivered"], summary["failed"], summary["anomaly_count"]) == (
        90,
        0,
        9,
    )
    assert [ack["ack_offset"] for ack in summary["delivery_sample"]] == list(range(10))
    assert [row["place"] for row in run(f"peek {log} --count 3")] == [1, 2, 3]
    assert 89 in [row["message_offset"] for row in run(f"tail {log} --count 1")]
    assert [
        row["message_offset"] for row in run(f"latest {log} --sensor humidity")
    ] == [88]

    run(
        f"ingest {log} {lake} --checkpoint-root {tmp_path}/progress --trigger available-now"
    )
    assert (
        sum(row["observation_count"] for row in run(f"stats {lake} --sensor pressure"))
        == 30
    )
    assert len(run(f"anomalies {lake}")) == 9
    assert len(run(f"anomalies {lake} --sensor humidity --limit 2")) == 2
    assert run(f"sql {lake} --statement 'SELECT count(*) n FROM curated_readings'") == [
        {"n": 90}
    ]
    assert {row["missing_count"] for row in run(f"audit {lake}")} == {0}
    repair_stats = run(f"repair {lake} --store-root {tmp_path}/versioned")
    assert sum(row["rows_after"] + row["removed_count"] for row in repair_stats) == 90
    compaction_stats = run(f"compact {lake} --new-lake-root {tmp_path}/new")
    assert {row["files_after"] for row in compaction_stats} == {1}
    run(f"report {lake} --output-dir {tmp_path}/reports")
    assert (tmp_path / "reports" / "summary.md").exists()
    run(
        f"stream --job latest-cache {log} --output-dir {tmp_path}/cache --trigger available-now"
    )
    assert (tmp_path / "cache" / "latest_readings").exists()


def test_ingest_respects_batch_size_and_lookups_report_not_found(
    spark, run, tmp_path, capsys
):
    log = f"--log {tmp_path}/log"
    lake = f"--lake-root {tmp_path}/lake"
    for _ in range(2):
        run(f"generate {log} --count 1")
    checkpoint = f"--checkpoint-root {tmp_path}/progress"
    run(f"ingest {log} {lake} {checkpoint} --trigger available-now --batch-size 1")
    assert len(list(tmp_path.glob("progress/raw/commits/[0-9]"))) == 2
    for lookup in (f"latest {log}", f"stats {lake}"):
        assert len(run(f"{lookup} --sensor temperature")) >= 1
        with pytest.raises(SystemExit, match="1"):
            run(f"{lookup} --sensor humidity")
        assert "Not found" in capsys.readouterr().err
    run(f"load {log} --store-root {tmp_path}/versioned")
    assert (
        SnapshotStore(spark, f"{tmp_path}/versioned").read(CURATED.table).count() == 2
    )


def test_replay_backfill_and_score_with_existing_lake(spark, run, tmp_path, data_dirs):
    data_dir = data_dirs["sf0.001"]
    lake = f"--lake-root {tmp_path}/lake"
    RAW.write(read_messages(spark, data_dir), f"{tmp_path}/archive")
    run(
        f"replay --rules {data_dir}/sensor_rules.parquet "
        f"--lake-root {tmp_path}/archive --new-lake-root {tmp_path}/lake"
    )
    january_df = CURATED.read(spark, f"{tmp_path}/lake").filter(
        "year = 2026 AND month = 1"
    )

    run(f"backfill {lake} --output-dir {tmp_path}/averages --year 2026 --month 1")
    averages_df = SnapshotStore(spark, f"{tmp_path}/averages").read(CONSUMPTION.table)
    assert (
        sum(row.observation_count for row in averages_df.collect())
        == january_df.count()
        > 0
    )

    log = f"--log {data_dir}/sensor_messages.parquet"
    run(f"score {log} {lake} --output-dir {tmp_path}/scores --trigger available-now")
    assert "z_score" in spark.read.parquet(f"{tmp_path}/scores/unusual").columns


def test_query_and_submit_commands(spark, run, tmp_path, data_dirs):
    data_dir = data_dirs["sf0.001"]
    run(
        f"query --name top_anomaly_hours --data-dir {data_dir} --output-dir {tmp_path}/hours"
    )
    assert spark.read.parquet(f"{tmp_path}/hours").count() == 5
    counts = run(
        f"submit --submissions {data_dir}/reading_submissions.parquet "
        f"--log {tmp_path}/log --rejects-dir {tmp_path}/rejects"
    )
    assert {row["message_key"] for row in counts} == {
        row["sensor_type"] for row in run("sensors")
    }


def test_publish_does_not_resend_delivered_messages(spark, run, tmp_path, data_dirs):
    outbox_path = f"{data_dirs['sf0.001']}/producer_outbox.parquet"
    log_path = f"{tmp_path}/log"
    summaries = run(
        f"publish --outbox {outbox_path} --log {log_path} --new-outbox {tmp_path}/first"
    )
    run(
        f"publish --outbox {tmp_path}/first --log {log_path} --new-outbox {tmp_path}/second"
    )
    outbox_df = spark.read.parquet(outbox_path)
    assert sum(summary["delivered"] for summary in summaries) == outbox_df.count()
    assert (
        spark.read.parquet(log_path).count()
        == outbox_df.filter("send_state <> 'delivered'").count()
        > 0
    )


@pytest.mark.parametrize(
    ("line", "refusal"),
    [
        ("stats --lake-root {0} --sensor humidity", "not available"),
        ("stream --job alarms --log {0}/absent --output-dir {0}", "no message log"),
        ("query --name read_history --data-dir {0}", "Unknown name"),
    ],
)
def test_rejected_command_prints_error_and_exits_nonzero(
    run, tmp_path, capsys, line, refusal
):
    with pytest.raises(SystemExit, match="1"):
        run(line.format(tmp_path))
    assert refusal in capsys.readouterr().err
