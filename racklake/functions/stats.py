"""Aggregate expressions shared by reports, and helpers for merging partial aggregates."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def anomaly_count() -> Column:
    """Count the readings that the platform flagged as anomalous."""
    return F.count_if("is_anomaly").alias("anomaly_count")


def observation_count() -> Column:
    """Count all readings."""
    return F.count("*").alias("observation_count")


def summary_aggregates() -> list[Column]:
    """Return the mean, min, max and count aggregates for a group of readings."""
    return [
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        observation_count(),
        anomaly_count(),
    ]


def merge_summaries() -> list[Column]:
    """Merge partial summaries, matching :func:`summary_aggregates` on the underlying readings."""
    count = F.sum("observation_count")
    return [
        (F.sum(F.col("mean_value") * F.col("observation_count")) / count).alias(
            "mean_value"
        ),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        count.alias("observation_count"),
        F.sum("anomaly_count").alias("anomaly_count"),
    ]


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage as a double, or null if the denominator is zero."""
    return F.try_divide(numerator * 100.0, denominator)


def moments(value: Column, window: WindowSpec | None = None) -> Column:
    """Return a struct of the count, mean, sum of squared deviations, min and max, ignoring nulls.

    Unlike raw sums of squares, these are numerically stable when the variance is small relative to
    the mean.
    """
    aggs = [func(value) for func in (F.count, F.avg, F.var_pop, F.min, F.max)]
    count, mean, variance, low, high = (
        agg.over(window) if window else agg for agg in aggs
    )
    return F.struct(
        count.alias("count"),
        F.coalesce(mean, F.lit(0.0)).alias("mean"),
        F.coalesce(variance * count, F.lit(0.0)).alias("squares"),
        low.alias("low"),
        high.alias("high"),
    )


def merge_moments(left: Column, right: Column) -> Column:
    """Merge the :func:`moments` of two disjoint groups (Chan, Golub and LeVeque, 1979).

    Either side may be null or represent an empty group.
    """
    count = left["count"] + right["count"]
    delta = right["mean"] - left["mean"]
    right_weight = right["count"] / F.greatest(count, F.lit(1))
    between_group_squares = delta * delta * left["count"] * right_weight
    merged = F.struct(
        count.alias("count"),
        (left["mean"] + delta * right_weight).alias("mean"),
        (left["squares"] + right["squares"] + between_group_squares).alias("squares"),
        F.least(left["low"], right["low"]).alias("low"),
        F.greatest(left["high"], right["high"]).alias("high"),
    )
    return F.when(left.isNull(), right).when(right.isNull(), left).otherwise(merged)


def sample_stddev(summary: Column) -> Column:
    """Compute the sample standard deviation from :func:`moments`.

    Returns null for fewer than two values, and 0 if all values are equal.
    """
    return (
        F.when(summary["count"] < 2, None)
        .when(summary["low"] == summary["high"], 0.0)
        .otherwise(F.sqrt(F.try_divide(summary["squares"], summary["count"] - 1)))
    )
