"""Synthetic readings for load tests, generated on the executors and reproducible from a seed."""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions import rules
from racklake.functions.clock import MINUTE_MS
from racklake.sources.topics import DEFAULT_TOPIC

DEFAULT_SOURCE = "site-A-rack-12"
ANOMALY_EVERY = 10

# Value ranges to sample for each sensor type: the normal range first, then the anomalous ones.
VALUE_RANGES = {
    "temperature": [(15.0, 35.0), (35.1, 45.0)],
    "humidity": [(30.0, 90.0), (90.1, 95.0)],
    "pressure": [(990.0, 1030.0), (980.0, 989.9), (1030.1, 1040.0)],
}


def generate_outbox(
    spark: SparkSession,
    count: int = 200,
    source: str = DEFAULT_SOURCE,
    topic: str = DEFAULT_TOPIC,
    seed: int = 0,
    span_minutes: float = 0,
    end_ms: int | None = None,
) -> DataFrame:
    """Generate pending outbox rows with round-robin sensor types and an anomaly every tenth row.

    Timestamps are spread evenly over ``span_minutes``, ending at ``end_ms`` (default: now). Values
    come from a hash of the seed and row number, so partitioning and retries do not affect them.
    """
    if count <= 0 or span_minutes < 0:
        raise ValueError(
            "The count must be positive and the time span must not be negative"
        )
    end_ms = time.time_ns() // 1_000_000 if end_ms is None else end_ms
    index = F.col("send_id")

    def sample_int(salt: str, upper_bound: Column) -> Column:
        return F.pmod(F.xxhash64(index, F.lit(seed), F.lit(salt)), upper_bound).cast(
            "int"
        )

    sensor_index = (index % len(VALUE_RANGES)).cast("int")
    bands = F.get(
        F.lit([[list(band) for band in ranges] for ranges in VALUE_RANGES.values()]),
        sensor_index,
    )
    anomaly_band_index = 1 + sample_int("band", F.size(bands) - 1)
    band = F.get(
        bands, F.when(index % ANOMALY_EVERY == 0, anomaly_band_index).otherwise(0)
    )
    low, high = (F.round(band[i] * 100).cast("bigint") for i in (0, 1))
    age_ms = (count - 1 - index) / max(count - 1, 1) * (span_minutes * MINUTE_MS)
    return (
        spark.range(count)
        .toDF("send_id")
        .withColumns(
            {
                "run_id": F.lit(seed).cast("bigint"),
                "sensor": F.get(F.lit(list(VALUE_RANGES)), sensor_index),
                "value": (low + sample_int("value", high - low + 1)) / 100,
            }
        )
        .withColumns(
            {
                "unit": rules.expected_unit("sensor"),
                "timestamp_ms": end_ms - F.round(age_ms).cast("bigint"),
                "source": F.lit(source),
                "anomaly": rules.is_anomalous("sensor"),
                "send_state": F.lit("pending"),
                "topic": F.lit(topic),
                "ack_partition": F.lit(None).cast("int"),
                "ack_offset": F.lit(None).cast("bigint"),
            }
        )
    )
