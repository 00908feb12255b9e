"""As-of (point-in-time) aggregation without sorting the events.

Each event is assigned to the next query timestamp and aggregated map-side before the shuffle. The
running maximum then processes roughly one row per query.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racklake.operators.columns import union_all
from racklake.operators.joins import join_lookup
from racklake.operators.ordered import with_running
from racklake.sources.workspace import materialize

# Events are joined to the query timestamps in their time bucket. Buckets are as wide as this allows.
MAX_TIMESTAMPS_PER_BUCKET = 64
# Candidate bucket widths as log2(microseconds), from 64 microseconds to about 19 hours.
_BUCKET_BITS_CANDIDATES = list(range(6, 37, 5))
_BUCKETS_PER_SLICE = 1 << 10


def _choose_bucket_bits(queries_df: DataFrame, keys: Sequence[str]) -> int:
    oversized_buckets_df = (
        queries_df.withColumn("bits", F.explode(F.lit(_BUCKET_BITS_CANDIDATES)))
        .groupBy(*keys, "bits", F.expr("shiftright(unix_micros(moment), bits)"))
        .count()
        .filter(F.col("count") > MAX_TIMESTAMPS_PER_BUCKET)
    )
    rejected_bits = oversized_buckets_df.agg(F.collect_set("bits")).first()[0]
    return max(set(_BUCKET_BITS_CANDIDATES).difference(rejected_bits))


def max_as_of(
    events_df: DataFrame, queries_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return the maximum ``value`` as of each distinct key and ``moment`` in ``queries_df``.

    The maximum covers the key's events at or before that ``moment``, and is null if there are none.
    """
    queries_df = materialize(queries_df.select(*keys, "moment").distinct())
    bucket_bits = _choose_bucket_bits(queries_df, keys)
    bucket = F.shiftright(F.unix_micros("moment"), bucket_bits).alias("slot")
    bucket_end = F.timestamp_micros(F.shiftleft(F.col("slot") + 1, bucket_bits) - 1)
    lookup_df = queries_df.groupBy(*keys, bucket).agg(
        F.collect_list("moment").alias("asked")
    )
    next_query_ts = F.array_min(
        F.filter("asked", lambda query_ts: query_ts >= F.col("moment"))
    )
    assigned_df = join_lookup(
        events_df.select("*", bucket), lookup_df, [*keys, "slot"], "left"
    ).select(*keys, F.coalesce(next_query_ts, bucket_end).alias("moment"), value)
    aggregated_df = (
        union_all([assigned_df, queries_df.withColumn("is_asked", F.lit(True))])
        .groupBy("moment", *keys)
        .agg(F.max(value).alias(value), F.max("is_asked").alias("is_asked"))
    )
    running_max_df = with_running(
        materialize(aggregated_df),
        keys,
        order=F.unix_micros("moment"),
        totals={value: (F.max, F.col(value))},
        width=_BUCKETS_PER_SLICE << bucket_bits,
        inclusive=True,
    )
    return running_max_df.filter("is_asked").drop("is_asked")
