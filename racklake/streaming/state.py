"""Table-backed streaming state with no expiry. Batch cost is roughly proportional to batch size."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racklake.functions.clock import HOUR_MS, floor_div
from racklake.operators.copies import sortable_struct
from racklake.operators.joins import Lookup
from racklake.schemas import Schema
from racklake.sources.snapshots import Draft, Snapshot, Table

BATCHES_PER_FOLD = 64
# This many of a batch's latest hours get their own range predicate; older hours share a single one.
_MAX_TIME_RANGES = 16


@dataclass(frozen=True)
class KeyedState:
    """State that keeps the latest row per key, as ranked by the ``order`` columns.

    Each batch appends only the keys it changed. Rows are deduplicated by key on read, and the
    table is compacted every ``BATCHES_PER_FOLD`` batches.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str]

    def read(self, snapshot: Snapshot, key_filter: Lookup | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``key_filter`` on all its columns."""
        rows = snapshot.read(self.table)
        if key_filter is not None:
            rows = rows.join(key_filter.hinted(), key_filter.rows.columns, "semi")
        return self._folded(rows)

    def update(self, draft: Draft, rows: DataFrame) -> None:
        """Upsert rows; a row supersedes its key's current row only if greater by ``order``."""
        draft.append(self.table, self._folded(rows))
        if len(draft.folders(self.table)) > BATCHES_PER_FOLD:
            draft.replace(self.table, self.read(draft))

    def _folded(self, rows: DataFrame) -> DataFrame:
        value_cols = [name for name in self.table.schema if name not in self.keys]
        latest_row = F.max(sortable_struct(self.order, value_cols)).alias("greatest")
        deduplicated = (
            rows.groupBy(*self.keys).agg(latest_row).select(*self.keys, "greatest.*")
        )
        return deduplicated.select(*self.table.schema)


@dataclass(frozen=True)
class TimedState:
    """State partitioned by hour and looked up by its ``time`` column in epoch milliseconds."""

    name: str
    columns: Schema
    time: str

    @property
    def table(self) -> Table:
        """The backing table in the snapshot store."""
        return Table(
            self.name, {**self.columns, "epoch_hour": "bigint"}, ("epoch_hour",)
        )

    def append(self, draft: Draft, rows: DataFrame) -> None:
        """Append rows to their hourly partitions."""
        draft.append(self.table, rows.withColumn("epoch_hour", self._hour()))

    def read_near(self, snapshot: Snapshot, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose time occurs in ``batch_df``.

        Partitions for other hours are pruned, and range predicates narrow the scan within an hour.
        """
        bounds_df = batch_df.groupBy(self._hour()).agg(
            F.min(self.time), F.max(self.time)
        )
        hourly_bounds = (
            sorted(bounds_df.collect()) if snapshot.folders(self.table) else []
        )
        older = hourly_bounds[:-_MAX_TIME_RANGES]
        recent = hourly_bounds[-_MAX_TIME_RANGES:]
        ranges = [(start_ms, end_ms) for _, start_ms, end_ms in recent]
        if older:
            ranges.append((older[0][1], older[-1][2]))
        in_range = reduce(
            or_, (F.col(self.time).between(*bounds) for bounds in ranges), F.lit(False)
        )
        stored = snapshot.read(
            self.table, {(str(hour),) for hour, _, _ in hourly_bounds}
        )
        return stored.filter(in_range).select(*self.columns)

    def _hour(self) -> Column:
        return floor_div(F.col(self.time), HOUR_MS)
