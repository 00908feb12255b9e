"""Serialise events into messages for publishing to a log, and deserialise them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racklake.functions.payload import encode_payload
from racklake.schemas import PAYLOAD_SCHEMA, to_ddl


def encode_messages(events: DataFrame, order: str) -> DataFrame:
    """Encode rows with payload fields and a ``topic`` as messages keyed by sensor type.

    ``order`` names a column of unique integers that defines the send order within each key.
    """
    return events.select(
        "topic",
        F.col("sensor").alias("message_key"),
        encode_payload().alias("raw_json"),
        F.col(order).alias("send_order"),
    )


def with_payload_fields(messages: DataFrame) -> DataFrame:
    """Parse each message's JSON payload and add its fields using the producer's column names."""
    fields = F.inline(F.array(F.from_json("raw_json", to_ddl(PAYLOAD_SCHEMA))))
    return messages.select("*", fields).withColumnRenamed("timestamp", "timestamp_ms")
