"""Validate submitted readings and publish the valid ones."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions import rules
from racklake.functions.checks import first_failed_check
from racklake.functions.payload import (
    parse_strict_tokens,
    token_string,
    token_type,
    replace_non_finite_literals,
)
from racklake.functions.text import (
    parse_decimal,
    parse_integer,
    round_to_hundredth,
    strip_space,
)
from racklake.operators.columns import evaluate_once
from racklake.operators.encoding import encode_messages, with_payload_fields
from racklake.sources.tables import read_submissions
from racklake.sources.topics import DEFAULT_TOPIC, FolderLog, MessageLog, publish
from racklake.sources.workspace import materialize, new_scratch_path

CREATED = 201
BAD_REQUEST = 400
UNPROCESSABLE = 422

# Error codes for checks that a well-formed request can fail; all others map to "bad_request".
CONTENT_ERRORS = {
    "sensor": "invalid_sensor",
    "range": "invalid_value",
    "unit": "invalid_unit",
}

REQUIRED_FIELDS = ["sensor", "value", "source"]
OPTIONAL_FIELDS = ["unit", "timestamp"]
VALIDATION_RESULT_COLUMNS = ["submission_id", "status", "code", "failed_check"]

_JSON_MEDIA_TYPE_PATTERN = r"(?is)\Aapplication/(.*\+)?json\z"


def _parse_submitted_number(token: Column) -> Column:
    json_type = token_type(token)
    # Spark serializes a number that overflows a double as "Infinity", including the quotes.
    return (
        F.when(json_type == "number", F.btrim(token, F.lit('"')).try_cast("double"))
        .when(json_type == "boolean", (token == "true").cast("double"))
        .otherwise(parse_decimal(token_string(token)))
    )


def _parse_submitted_timestamp(token: Column) -> Column:
    return (
        F.when(token == "true", 1)
        .when(token == "false", 0)
        .otherwise(parse_integer(token))
    )


def _missing_fields() -> Column:
    return F.array_except(F.lit(sorted(REQUIRED_FIELDS)), "keys")


def _validation_checks() -> dict[str, Column]:
    body = F.col("tokens")
    keys = F.col("keys")
    sensor = F.col("sensor")
    media_type = strip_space(F.substring_index("content_type", ";", 1))
    return {
        "content_type": media_type.rlike(_JSON_MEDIA_TYPE_PATTERN),
        "body": body.isNotNull(),
        "required": F.size(_missing_fields()) == 0,
        "sensor_text": sensor.isNotNull(),
        "sensor": rules.is_supported("sensor"),
        "numeric": F.col("value").isNotNull(),
        "range": rules.is_plausible("sensor"),
        "source": F.col("source") != "",
        "unit": ~F.array_contains(keys, "unit")
        | (token_string(body["unit"]) == rules.expected_unit("sensor")),
        "timestamp": ~F.array_contains(keys, "timestamp")
        | F.col("timestamp").isNotNull(),
    }


def _error_messages() -> dict[str, Column | str]:
    """Return the client-facing error message for each validation check."""
    sensor = F.col("sensor")
    return {
        "content_type": "The content type must be JSON.",
        "body": "The body must be exactly one JSON object.",
        "required": F.format_string(
            "The body lacks %s.", F.array_join(_missing_fields(), ", ")
        ),
        "sensor_text": "The sensor must be given as text.",
        "sensor": F.format_string("The sensor type '%s' is not supported.", sensor),
        "numeric": "The value must be a number.",
        "range": F.format_string("No %s sensor can measure %s.", sensor, "value"),
        "source": "The source must be text that is not blank.",
        "unit": F.format_string(
            "The unit of %s is '%s'.", sensor, rules.expected_unit("sensor")
        ),
        "timestamp": "The timestamp must be a whole number of epoch milliseconds.",
    }


def _select_by_failed_check(values_by_check: Mapping[str, Column | str]) -> Column:
    failed_check = F.col("failed_check")
    return F.coalesce(
        *(
            F.when(failed_check == check, value)
            for check, value in values_by_check.items()
        )
    )


def check_submissions(submissions: DataFrame) -> DataFrame:
    """Return each submission's parsed fields and validation result, based on its first failed check."""
    body = F.col("tokens")
    failed_check = F.col("failed_check")
    fields = F.struct(
        F.json_object_keys("body").alias("keys"),
        token_string(body["sensor"]).alias("sensor"),
        _parse_submitted_number(body["value"]).alias("value"),
        strip_space(token_string(body["source"])).alias("source"),
        _parse_submitted_timestamp(body["timestamp"]).alias("timestamp"),
    )
    content_error = _select_by_failed_check(CONTENT_ERRORS)
    tokens = parse_strict_tokens(F.col("body"), REQUIRED_FIELDS + OPTIONAL_FIELDS)
    normalized = submissions.withColumn(
        "body", replace_non_finite_literals(F.col("body"))
    )
    return (
        evaluate_once(normalized, "tokens", tokens)
        .select("*", F.inline(F.array(fields)))
        .withColumn("failed_check", first_failed_check(_validation_checks()))
        .withColumns(
            {
                "status": F.when(failed_check.isNull(), CREATED)
                .when(content_error.isNull(), BAD_REQUEST)
                .otherwise(UNPROCESSABLE),
                "code": F.when(
                    failed_check.isNotNull(),
                    F.coalesce(content_error, F.lit("bad_request")),
                ),
                "message": _select_by_failed_check(_error_messages()),
            }
        )
        .select(
            *VALIDATION_RESULT_COLUMNS,
            "message",
            "received_at",
            "sensor",
            "value",
            "source",
            "timestamp"
        )
    )


def build_accepted_events(validated: DataFrame) -> DataFrame:
    """Convert accepted submissions to payload fields, filling in defaults and rounding the value.

    The anomaly flag uses the unrounded value; curation later recomputes it from the rounded one.
    """
    return validated.filter(F.col("status") == CREATED).select(
        "submission_id",
        "sensor",
        round_to_hundredth(F.col("value")).alias("value"),
        rules.expected_unit("sensor").alias("unit"),
        F.coalesce("timestamp", F.unix_millis("received_at")).alias("timestamp"),
        "source",
        rules.is_anomalous("sensor").alias("anomaly"),
    )


def ingest_submissions(
    submissions: DataFrame,
    log: MessageLog,
    rejects_dir: str,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Publish accepted submissions and return their messages; append rejects to ``rejects_dir``."""
    validated = materialize(check_submissions(submissions))
    rejected = validated.filter(F.col("status") != CREATED).select(
        *VALIDATION_RESULT_COLUMNS, "message", "received_at"
    )
    rejected.write.parquet(rejects_dir, mode="append")
    events = build_accepted_events(validated).withColumn("topic", F.lit(topic))
    return publish(encode_messages(events, order="submission_id"), log)


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's validation status and its first failed check, if any."""
    return check_submissions(read_submissions(spark, data_dir)).select(
        *VALIDATION_RESULT_COLUMNS
    )


def submission_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid submissions to a ``FolderLog`` and return the published messages."""
    published = ingest_submissions(
        read_submissions(spark, data_dir),
        FolderLog(new_scratch_path(spark, "topic")),
        new_scratch_path(spark, "rejected-submissions"),
    )
    return with_payload_fields(
        published.select(
            F.col("send_order").alias("submission_id"), "message_key", "raw_json"
        )
    )
