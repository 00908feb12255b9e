"""Tests for message validation and rejection reasons during curation."""

from pyspark.sql import functions as F

from racklake.operators import curation
from racklake.plans.topic.quality import curate_with_quarantine
from racklake.sources.zones import CURATED
from tests.rows import NEW_YEAR_MS, make_input_df, message, payload

# Synthetic payloads, most deliberately invalid, mapped to their rejection reason (None if valid).
EXPECTED_REJECTION_REASONS = {
    payload(): None,
    payload(value=20, extra={"a": [1]}): None,
    payload(source={"a": 1}): None,
    payload(source=""): None,
    payload().replace('"', "'"): None,
    payload() + "}} and more": None,
    payload().replace("{", '{"value":"x","timestamp":1.5,'): None,
    None: "empty",
    " \t\r\n\x0b\x0c": "empty",
    "\xa0": "malformed",
    "null": "malformed",
    f"[{payload()}]": "malformed",
    payload()[:-1]: "malformed",
    payload(value="x")[:-1]: "malformed",
    "{}": "incomplete",
    '{"anomaly":1}': "incomplete",
    payload(value="20.5"): "incomplete",
    payload(timestamp=str(NEW_YEAR_MS)): "incomplete",
    payload(timestamp=float(NEW_YEAR_MS)): "incomplete",
    payload(timestamp=2**63): "incomplete",
    payload().replace("}", ',"anomaly":"false"}'): "incomplete",
    payload().replace("}", ',"timestamp":1.0}'): "incomplete",
    payload().replace("}", f',"timestamp":{NEW_YEAR_MS}.0}}'): "incomplete",
    payload(timestamp=1_000).replace("}", ',"timestamp":1e3}'): "incomplete",
    payload().replace("{", f'{{"timestamp":{NEW_YEAR_MS}.0,'): None,
    payload().replace("}", ',"unit":null}'): "incomplete",
    payload("co2", timestamp=253_402_300_800_000): "bad_time",
    payload("temperature ", unit="K"): "unknown_sensor",
    payload(5): "unknown_sensor",
    payload(unit="c", value=999): "wrong_unit",
    payload(value=float("nan")): "implausible_value",
    payload(value="-Infinity"): "implausible_value",
}


def make_messages_df(spark, payloads):
    rows = [message(offset, raw_json) for offset, raw_json in enumerate(payloads)]
    return make_input_df(spark, "sensor_messages", rows)


def test_reject_reason_reports_first_failed_check(spark):
    reasons_df = curation.decode(
        make_messages_df(spark, EXPECTED_REJECTION_REASONS)
    ).select("raw_json", curation.reject_reason())
    assert dict(reasons_df.collect()) == EXPECTED_REJECTION_REASONS


def test_plausible_ranges_are_inclusive_and_anomaly_thresholds_are_exclusive(spark):
    expected_flags = {
        "temperature": {
            -40.01: None,
            -40: False,
            35: False,
            35.01: True,
            85: True,
            85.01: None,
        },
        "humidity": {
            -0.01: None,
            0: False,
            90: False,
            90.01: True,
            100: True,
            100.01: None,
        },
        "pressure": {
            869.9: None,
            870: True,
            990: False,
            1030: False,
            1100: True,
            1100.1: None,
        },
    }
    cases = {
        payload(sensor, value, anomaly=not flag): flag
        for sensor, flags_by_value in expected_flags.items()
        for value, flag in flags_by_value.items()
    }
    readings_df = curation.valid_readings(make_messages_df(spark, cases)).select(
        "raw_json", "is_anomaly"
    )
    expected = {raw_json: flag for raw_json, flag in cases.items() if flag is not None}
    assert dict(readings_df.collect()) == expected


def test_every_message_is_either_curated_or_quarantined(spark, tmp_path):
    rejected_df = curate_with_quarantine(
        make_messages_df(spark, EXPECTED_REJECTION_REASONS), str(tmp_path)
    )
    curated_df = CURATED.read(spark, str(tmp_path)).select("raw_json", F.lit(None))
    stored_rows = rejected_df.select("raw_json", "reason").union(curated_df).collect()
    assert len(stored_rows) == len(EXPECTED_REJECTION_REASONS)
    assert dict(stored_rows) == EXPECTED_REJECTION_REASONS


def test_added_integer_field_is_parsed_from_last_duplicate_key(spark):
    payloads = [
        payload(battery=5).replace("}", f',"battery":{token}}}')
        for token in ("5.0", '"5"', "6")
    ]
    readings_df = curation.valid_readings(
        make_messages_df(spark, payloads), {"battery": "bigint"}
    )
    assert [row.battery for row in readings_df.collect()] == [None, None, 6]
