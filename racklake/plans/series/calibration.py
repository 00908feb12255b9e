"""Estimate each sensor's constant bias relative to the other racks at its site.

Each hourly mean is modelled as a site-hour effect plus a rack bias. After eliminating the site-hour
effects, least squares finds the biases whose summed deviations (a rack's deviation from each hour's
average, summed over its hours) equal those of the observed means. The conjugate gradient solver is
matrix-free: it only recomputes these sums, so rack pairs are never materialized.

Biases are only identifiable within a group of racks that share hours, and sum to 0 in each group.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.text import site_of
from racklake.operators.components import connected_components, min_component_labels
from racklake.operators.groups import (
    MAX_ROWS_PER_TASK,
    Group,
    apply_per_group,
    split_by_size,
)
from racklake.operators.joins import Lookup
from racklake.operators.means import hourly_means
from racklake.schemas import SERIES_KEY
from racklake.sources.tables import read_history
from racklake.sources.workspace import written

# The solver stops when the squared residual falls to this fraction of its initial value.
CONVERGENCE_TOLERANCE = 1e-24
# Exact arithmetic needs at most one iteration per rack; allow this multiple for rounding error.
ITERATION_ALLOWANCE = 10
# Large sites are solved together in batches of about this many racks, with a few values per rack.
RACKS_PER_BATCH = 500_000

_SITE_KEY = ["site", "sensor_type"]
_BIAS_SCHEMA = {
    "sensor_source": "string",
    "hour_count": "bigint",
    "group_size": "bigint",
    "bias": "double",
}


def estimate_biases(
    readings: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each series' bias, its hour count, and the size of its comparison group.

    All sites use the same solver. If a site's hourly means fit in one task, it runs in that task;
    otherwise each iteration is one Spark pass over the means. Failure to converge raises an error.
    """
    means = hourly_means(readings).withColumns(
        {"site": site_of("sensor_source"), "hour_start": F.unix_seconds("hour_start")}
    )
    small_sites, large_sites = split_by_size(means, _SITE_KEY, max_rows_per_task)
    biases = apply_per_group(small_sites, _SITE_KEY, _solve_in_task, _BIAS_SCHEMA)
    if large_sites is not None:
        num_batches = ceil(
            large_sites.select(*SERIES_KEY).distinct().count() / RACKS_PER_BATCH
        )
        for batch_id in range(num_batches):
            batch = large_sites.where(
                F.pmod(F.xxhash64(*_SITE_KEY), F.lit(num_batches)) == batch_id
            )
            biases = biases.unionByName(_solve_distributed(batch))
    return biases.select(*SERIES_KEY, "site", "hour_count", "group_size", "bias")


def solve_biases(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    hour_count: np.ndarray,
    group_ids: np.ndarray,
) -> np.ndarray:
    """Solve ``matvec(bias) = rhs`` by conjugate gradients, preconditioned with the hour counts."""
    bias = np.zeros(len(group_ids))
    residual = _centre_by_group(rhs, group_ids)
    direction = residual / hour_count
    error = residual @ direction
    tolerance = max(error, 1.0) * CONVERGENCE_TOLERANCE
    for _ in range(ITERATION_ALLOWANCE * (len(group_ids) + 1)):
        if not np.isfinite(error):
            break
        if error <= tolerance:
            return _centre_by_group(bias, group_ids)
        product = matvec(direction)
        step_size = error / (direction @ product)
        bias = bias + step_size * direction
        residual = residual - step_size * product
        error, prev_error = residual @ (residual / hour_count), error
        direction = residual / hour_count + error / prev_error * direction
    raise ArithmeticError(
        f"The biases of {len(group_ids)} racks did not converge: error {error}"
    )


def _centre_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return (
        values
        - np.bincount(group_ids, values)[group_ids] / np.bincount(group_ids)[group_ids]
    )


def _solve_in_task(means: Group) -> Iterable[tuple]:
    rack_idx, sources = pd.factorize(means["sensor_source"])
    hour_idx, hours = pd.factorize(means["hour_start"])
    group_ids = min_component_labels(
        rack_idx, hour_idx + len(sources), len(sources) + len(hours)
    )[: len(sources)]
    hour_count = np.bincount(rack_idx)

    def sum_deviations(values: np.ndarray) -> np.ndarray:
        return np.bincount(rack_idx, _centre_by_group(values, hour_idx))

    bias = solve_biases(
        lambda x: sum_deviations(x[rack_idx]),
        sum_deviations(means["mean"]),
        hour_count,
        group_ids,
    )
    return zip(sources, hour_count, np.bincount(group_ids)[group_ids], bias)


def _solve_distributed(means: DataFrame) -> DataFrame:
    """Solve in Spark, shuffling once into a row per site and hour and collecting only rack sums."""
    racks = Lookup.of(
        means.groupBy("site", *SERIES_KEY)
        .agg(F.count("*").alias("hour_count"))
        .withColumn("rack", F.monotonically_increasing_id())
    )
    site_hours = written(
        racks.selected(*SERIES_KEY, "rack")
        .join(means, SERIES_KEY)
        .groupBy(*_SITE_KEY, "hour_start")
        .agg(F.collect_list(F.struct("rack", "mean")).alias("cells"))
        .select("cells.rack", "cells.mean")
    )
    edges = site_hours.select(
        F.array_min("rack").alias("left"), F.explode("rack").alias("right")
    )
    groups = connected_components(edges.distinct()).withColumnRenamed("node", "rack")
    rack_info = (
        racks.rows.join(groups, "rack")
        .select("rack", "hour_count", "component")
        .toArrow()
    )
    rack_ids, hour_count, component = (
        column.to_numpy() for column in rack_info.sort_by("rack").columns
    )

    def sum_deviations(values: np.ndarray | None = None) -> np.ndarray:
        """Sum each rack's hourly deviations for ``values``, or for the observed means if None."""

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(rack_ids))
            for batch in batches:
                rack_idx = np.searchsorted(rack_ids, batch["rack"].flatten().to_numpy())
                batch_values = (
                    batch["mean"].flatten().to_numpy()
                    if values is None
                    else values[rack_idx]
                )
                hour_idx = batch["rack"].value_parent_indices().to_numpy()
                sums += np.bincount(
                    rack_idx, _centre_by_group(batch_values, hour_idx), len(rack_ids)
                )
            yield pa.record_batch(
                {"number": np.flatnonzero(sums), "part": sums[sums != 0]}
            )

        projected = site_hours if values is None else site_hours.select("rack")
        partial_sums = projected.mapInArrow(
            compute_partial_sums, "number long, part double"
        )
        totals = partial_sums.groupBy("number").sum("part").toArrow()
        return np.bincount(
            *(column.to_numpy() for column in totals.columns), len(rack_ids)
        )

    group_ids = np.searchsorted(rack_ids, component)
    bias = solve_biases(sum_deviations, sum_deviations(), hour_count, group_ids)
    bias_table = pa.table(
        {
            "rack": rack_ids,
            "group_size": np.bincount(group_ids)[group_ids],
            "bias": bias,
        }
    )
    solution = racks.rows.join(means.sparkSession.createDataFrame(bias_table), "rack")
    return written(solution.select(*_SITE_KEY, *_BIAS_SCHEMA))


def calibration_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's bias from the history, even if racks report in different hours."""
    return estimate_biases(read_history(spark, data_dir))
