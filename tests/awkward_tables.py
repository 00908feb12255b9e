"""A small data folder made of edge cases. All content, damaged text too, is made up for the tests.

Times lie on a five-minute lattice, give or take a millisecond, so that ties and exact limits are
the rule rather than the exception.
"""

import json
import random
from collections.abc import Iterator

from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    NEW_YEAR_MS,
    UNITS,
    from_epoch_ms,
    message,
    payload,
    reading,
)

SOURCES = [
    "site-a-rack-1",
    "site-a-rack-01",
    "site-a-rack-2",
    "site-a-rack-3",
    "site-a-rack-5",
    "site-a-rack-4-rack-0",
    "site-é-rack-9",
    "site-é-rack-10",
    'odd "name", |',
    "",
]
TOPICS = ["racks", "lab/racks=2 %41"]
# (normal values, anomalous values) per sensor type, including boundary values.
SENSOR_VALUES = {
    "temperature": ([20.0, 21.5, 35.0, -40.0], [35.01, 50.0, 85.0]),
    "humidity": ([45.0, 46.25, 90.0, 0.0], [90.01, 100.0]),
    "pressure": ([1000.0, 1000.01, 990.0, 1030.0], [870.0, 989.99, 1030.01]),
}
GAP_MINUTES = [5, 5, 5, 5, 10, 10, 15, 15, 15, 30, 30, 45, 60]
LONG_GAP_MINUTES = [65, 120, 125, 400, 1440]
MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\n",
    "probe offline",
    "null",
    "17",
    "{}",
    '{"value":"x"}',
    f"[{payload()}]",
    payload()[:40],
    payload() + " trailing",
    payload().replace('"', "'"),
    payload().replace('"sensor"', '"Sensor"'),
    payload().replace("{", '{"value":"first",'),
    payload().replace("}", ',"value":"20.5"}'),
    payload().replace("}", f',"timestamp":{NEW_YEAR_MS}.0}}'),
    payload(battery=5).replace("}", ',"battery":5.0}'),
    payload(value=float("nan")),
    payload(value="Infinity"),
    payload(value=85.01),
    payload(value=None),
    payload(unit="F"),
    payload(source=12),
    payload(anomaly="true"),
    payload(timestamp=float(NEW_YEAR_MS)),
    payload(timestamp=2**62),
    payload(timestamp=-1),
    payload(timestamp=-400_000),
    payload(timestamp=-400_000, value=40),
    payload("co2", 1200.0),
    payload("Temperature", link={"hops": [1, 2]}, tags=["é"], battery=None),
]


def _generate_series(
    rng: random.Random, sensor: str, start_ms: int, end_ms: int
) -> Iterator[tuple]:
    """Yield (timestamp, value, is_anomaly) for one series, with long runs of one state or value."""
    event_ms = start_ms
    is_anomaly = False
    value = None
    while event_ms < end_ms:
        state_changed = rng.random() < 0.12
        is_anomaly ^= state_changed
        if state_changed or value is None or rng.random() < 0.4:
            choices = SENSOR_VALUES[sensor][is_anomaly]
            value = rng.choices(choices, [30, 30, 1, 1][: len(choices)])[0]
        yield event_ms + rng.choice([0, 0, 0, 0, 1, -1]), value, is_anomaly
        event_ms += (
            rng.choice(LONG_GAP_MINUTES if rng.random() < 0.03 else GAP_MINUTES)
            * MINUTE
        )


def _random_delay(rng: random.Random) -> float:
    return rng.choices(
        [0, 0.5, 20_000, 7 * MINUTE, 5 * HOUR, -10 * MINUTE], [20, 4, 4, 2, 1, 1]
    )[0]


def _assign_offsets(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign each row a unique (topic, partition, offset), with gaps, roughly in ingestion order."""
    last_offsets = {}
    for row in sorted(
        rows, key=lambda row: row["ingestion_time"].timestamp() + rng.random() * 600
    ):
        topic_partition = rng.choice(TOPICS), rng.choice([0, 7])
        last_offsets[topic_partition] = (
            last_offsets.get(topic_partition, 2**32 - 300)
            + rng.choices([1, 2, 70_000], [200, 4, 1])[0]
        )
        row.update(
            topic=topic_partition[0],
            partition_id=topic_partition[1],
            message_offset=last_offsets[topic_partition],
        )
    return rows


def _generate_history(rng: random.Random) -> list[dict]:
    start_ms = NEW_YEAR_MS - 12 * DAY
    end_ms = NEW_YEAR_MS - DAY
    rows = []

    def add_reading(event_ms, value, ingestion_ms=None, **overrides):
        ingestion_time = from_epoch_ms(
            event_ms + _random_delay(rng) if ingestion_ms is None else ingestion_ms
        )
        producer_anomaly = rng.random() < 0.3
        rows.append(
            reading(
                0,
                event_ms,
                value,
                ingestion_time=ingestion_time,
                producer_anomaly=producer_anomaly,
                **overrides,
            )
        )

    for source in SOURCES:
        for sensor in SENSOR_VALUES:
            for event_ms, value, is_anomaly in _generate_series(
                rng, sensor, start_ms + rng.randrange(6) * DAY, end_ms
            ):
                for copy_index in range(rng.choices([1, 2, 3], [30, 2, 1])[0]):
                    series_key = {"sensor_source": source, "sensor_type": sensor}
                    add_reading(
                        event_ms,
                        value + copy_index // 2,
                        is_anomaly=is_anomaly,
                        **series_key,
                    )
    for step in range(-300, 300):
        add_reading(
            end_ms - 2 * DAY + 7 * step,
            rng.choice([20, 20, 40]),
            sensor_source="site-hub-rack-1",
        )
    for _ in range(1_100):
        add_reading(
            end_ms - 3 * DAY, rng.choice([40, 41]), sensor_source="site-hub-rack-2"
        )
    for event_ms in (-DAY - 1, -1_500, -500, 0, 15 * MINUTE, NEW_YEAR_MS + 3_650 * DAY):
        add_reading(event_ms, 36, ingestion_ms=end_ms - DAY)
    for sensor in ("", "Temperature", "co2", "a/b=c, d"):
        add_reading(end_ms - HOUR, 500, sensor_type=sensor)
    rows = _assign_offsets(rng, rows)
    return rows + rng.sample(rows, 300)


def _generate_messages(rng: random.Random, history: list[dict]) -> list[dict]:
    start_ms = NEW_YEAR_MS - DAY
    end_ms = NEW_YEAR_MS + DAY // 2
    rows = []

    def add_message(raw_json, ingestion_ms):
        rows.append(
            message(
                0,
                raw_json,
                ingestion_ms,
                message_key=rng.choice([*SENSOR_VALUES, None, ""]),
            )
        )

    for source in SOURCES:
        for sensor in SENSOR_VALUES:
            for event_ms, value, _ in _generate_series(
                rng, sensor, start_ms, end_ms - rng.randrange(9) * HOUR
            ):
                device_fields = rng.choice(
                    [{}, {"battery": 80, "firmware": "1.2"}, {"battery": 0.5}]
                )
                for _ in range(rng.choices([1, 2], [15, 1])[0]):
                    raw_json = payload(
                        sensor, value, event_ms, source=source, **device_fields
                    )
                    add_message(raw_json, event_ms + _random_delay(rng))
    for history_row in rng.sample(history, 40):
        event_ms = history_row["event_timestamp_ms"]
        source = history_row["sensor_source"]
        add_message(
            payload(history_row["sensor_type"], 22.0, event_ms, source=source), end_ms
        )
    for raw_json in MALFORMED_PAYLOADS:
        add_message(raw_json, start_ms)
        add_message(raw_json, end_ms)
    return _assign_offsets(rng, rows)


def _generate_submissions(rng: random.Random) -> list[dict]:
    field_values = {
        "sensor": [*SENSOR_VALUES, *SENSOR_VALUES, "temperature", "co2", 5, None],
        "value": [
            2.675,
            40.125,
            35.004,
            0,
            1000.005,
            " +1e1 ",
            ".5",
            "1_0",
            "NaN",
            True,
            None,
            [],
        ],
        "source": ["a", "a", " a b\xa0\n", 'q"\\', "　", 7, None],
        "unit": [*UNITS.values(), "C", None],
        "timestamp": [NEW_YEAR_MS, NEW_YEAR_MS, -1, 1.0, "1", True, 2**63, None],
    }
    presence_rates = {
        "sensor": 0.95,
        "value": 0.95,
        "source": 0.95,
        "unit": 0.3,
        "timestamp": 0.4,
    }
    bodies = [
        json.dumps(
            {
                name: rng.choice(values)
                for name, values in field_values.items()
                if rng.random() < presence_rates[name]
            }
        )
        for _ in range(600)
    ]
    content_types = ["application/json"] * 20 + [
        " Application/X+JSON ;q",
        "application/jsonl",
        "",
        None,
    ]
    return [
        {
            "submission_id": 3 * index - 10,
            "received_at": from_epoch_ms(NEW_YEAR_MS + index + 0.7),
            "content_type": rng.choice(content_types),
            "body": body,
        }
        for index, body in enumerate(bodies + MALFORMED_PAYLOADS)
    ]


def _generate_outbox(rng: random.Random, messages: list[dict]) -> list[dict]:
    rows = []
    for index, msg in enumerate(rng.sample(messages, 400)):
        event = json.loads(
            payload() if msg["raw_json"] in MALFORMED_PAYLOADS else msg["raw_json"]
        )
        row = {
            **event,
            "send_id": index * 1_000,
            "run_id": rng.choices([1, 2, index + 3], [20, 5, 1])[0],
            "timestamp_ms": event["timestamp"],
            "send_state": rng.choice(
                ["pending", "delivered", "delivered", "failed", "Failed"]
            ),
            "topic": msg["topic"],
            "ack_partition": msg["partition_id"],
            "ack_offset": msg["message_offset"] + rng.choice([0, 0, 0, 1, 999]),
        }
        if rng.random() < 0.2:
            row[
                rng.choice(["value", "unit", "anomaly", "ack_partition", "ack_offset"])
            ] = None
        rows.append(row)
    return rows


def _generate_commits(rng: random.Random, messages: list[dict]) -> list[dict]:
    rows = [
        {
            "sink": sink,
            "batch_id": batch_id,
            "topic": msg["topic"],
            "partition_id": rng.choice([msg["partition_id"]] * 9 + [3]),
            "next_offset": msg["message_offset"],
            "committed_at": rng.choice(
                [msg["ingestion_time"], from_epoch_ms(NEW_YEAR_MS), from_epoch_ms(0)]
            ),
        }
        for sink, num_batches in (
            ("raw", 40),
            ("curated", 3),
            ("Curated", 9),
            ("consumption", 9),
        )
        for batch_id, msg in enumerate(rng.sample(messages, num_batches))
    ]
    return rows + rows[:5]


def _generate_requests(rng: random.Random) -> list[dict]:
    timestamps = [
        NEW_YEAR_MS - days * DAY - delta_ms
        for days in range(14)
        for delta_ms in (0, 0.5, 5 * MINUTE)
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": from_epoch_ms(rng.choice([*timestamps, DAY, -2 * DAY])),
            "endpoint": rng.choice(
                ["stats", "anomalies"] * 3 + ["latest", "sensors", "Stats"]
            ),
            "sensor_arg": rng.choice([*SENSOR_VALUES, *SENSOR_VALUES, None, "", "co2"]),
            "days_arg": rng.choice(
                [None, "1", "1", " +02\t", "90", "91", "-0", "", "1.0", "٣"]
            ),
            "limit_arg": rng.choice(
                [None, "1", "1000", "0" * 30 + "7", "1001", "9" * 30, "1 0"]
            ),
        }
        for request_id in range(400)
    ]


def _generate_rules() -> list[dict]:
    columns = "sensor_type valid_from unit plausible_low plausible_high anomaly_below anomaly_above"
    versions = [
        ("temperature", from_epoch_ms(0), "C", -40.0, 85.0, None, 35.0),
        (
            "temperature",
            from_epoch_ms(NEW_YEAR_MS - 3 * DAY),
            "C",
            0.0,
            40.0,
            None,
            None,
        ),
        (
            "temperature",
            from_epoch_ms(NEW_YEAR_MS - 3 * DAY),
            "C",
            20.0,
            50.0,
            21.5,
            35.01,
        ),
        (
            "humidity",
            from_epoch_ms(NEW_YEAR_MS - 2 * DAY),
            "%RH",
            0.0,
            100.0,
            None,
            90.0,
        ),
        ("humidity", from_epoch_ms(NEW_YEAR_MS), "%", 0.0, 100.0, 46.0, None),
        ("co2", from_epoch_ms(NEW_YEAR_MS), "ppm", 250.0, 9000.0, None, 1000.0),
    ]
    return [
        {"rule_id": rule_id, **dict(zip(columns.split(), version))}
        for rule_id, version in enumerate(versions)
    ]


def _generate_labels(rng: random.Random) -> list[dict]:
    return [
        {
            "label_id": label_id,
            "sensor_source": rng.choice(SOURCES),
            "sensor_type": rng.choice(list(SENSOR_VALUES)),
            "label_day": from_epoch_ms(NEW_YEAR_MS - rng.randrange(14) * DAY).date(),
            "fault": rng.choice(["none", "none", "None", "stuck", None]),
        }
        for label_id in range(400)
    ]


def _generate_lake_zones(rng: random.Random) -> dict[str, list[dict]]:
    """Generate lake zones with missing, duplicate, mismatched and orphaned (no valid message) rows."""
    raw_rows = []
    curated_rows = []
    consumption_rows = []
    for offset in range(300):
        event_ms = (
            rng.choice([NEW_YEAR_MS] * 9 + [0]) + rng.randrange(-300, 300) * 5 * MINUTE
        )
        value = rng.choice([20, 20.5, 40, 999])
        msg = message(offset, payload(value=value, timestamp=event_ms), event_ms)
        raw_rows += [msg] * rng.randrange(3)
        curated_rows += [reading(offset, event_ms, value)] * rng.choice([0, 1, 1, 1, 3])
        if rng.random() < 0.2:
            corrupt_fields = rng.choice(
                [{"sensor_type": ""}, {"event_time": from_epoch_ms(event_ms + DAY)}]
            )
            curated_rows += [
                reading(offset, event_ms, value, **corrupt_fields)
            ] * rng.choice([1, 2])
        window = {
            "window_start": from_epoch_ms(event_ms),
            "window_end": from_epoch_ms(event_ms + 5 * MINUTE),
        }
        stats = dict.fromkeys(["mean_value", "min_value", "max_value"], float(value))
        counts = {"observation_count": 1, "anomaly_count": int(value > 35)}
        aggregate_row = {"sensor_type": "temperature", **window, **stats, **counts}
        consumption_rows += [aggregate_row] * rng.randrange(3)
    return {
        "lake_raw": raw_rows,
        "lake_curated": curated_rows,
        "lake_consumption": consumption_rows,
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    history = _generate_history(rng)
    messages = _generate_messages(rng, history)
    return {
        "curated_history": history,
        "sensor_messages": messages,
        "reading_submissions": _generate_submissions(rng),
        "producer_outbox": _generate_outbox(rng, messages),
        "sink_commits": _generate_commits(rng, messages),
        "read_requests": _generate_requests(rng),
        "sensor_rules": _generate_rules(),
        "fault_labels": _generate_labels(rng),
        **_generate_lake_zones(rng),
    }
