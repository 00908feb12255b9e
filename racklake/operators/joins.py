"""Skew-aware joins between large DataFrames and derived lookup tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from racklake.sources.files import Storage
from racklake.sources.workspace import held, new_scratch_path, write_table

# Session config key and default for the maximum uncompressed size of a broadcast lookup.
MAX_BROADCAST_BYTES_CONF = "spark.racklake.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 8 << 20
# A key is hot if it has more than 1 / MAX_HOT_KEYS of the rows, which also caps the hot key count.
MAX_HOT_KEYS = 50


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(MAX_BROADCAST_BYTES)))


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    if isinstance(dtype, StructType):
        data_size = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        sizes = F.transform(
            value, lambda item: _estimate_value_bytes(item, dtype.elementType)
        )
        data_size = F.aggregate(
            sizes, F.lit(0).cast("long"), lambda total, size: total + size
        )
    elif isinstance(dtype, StringType | BinaryType):
        data_size = F.octet_length(value)
    else:
        return F.lit(8)
    return F.coalesce(data_size, F.lit(0)) + 8


def _fits_broadcast(df: DataFrame) -> bool:
    size_bytes = df.agg(F.sum(_estimate_value_bytes(F.struct("*"), df.schema))).first()[
        0
    ]
    return (size_bytes or 0) <= _broadcast_limit(df.sparkSession)


@dataclass(frozen=True)
class Lookup:
    """A lookup table of any size, materialised and measured once for reuse across joins."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, path: str | None = None) -> "Lookup":
        """Write ``df`` as a new lookup table at ``path``, or in the shared scratch directory."""
        spark = df.sparkSession
        path = path or new_scratch_path(spark, "lookup")
        stored = write_table(df, path)
        # File size alone is not sufficient, since repetitive data can compress 100x.
        files_within_limit = Storage(spark, path).size(path) <= _broadcast_limit(spark)
        return cls(stored, files_within_limit and _fits_broadcast(stored.coalesce(1)))

    @classmethod
    @contextmanager
    def held(cls, df: DataFrame) -> Iterator["Lookup"]:
        """Yield a lookup that is cached for the duration of the context instead of written out."""
        with held(df):
            yield cls(df, _fits_broadcast(df))

    def named(self, *columns: str) -> "Lookup":
        """Return a copy of the lookup with its columns renamed."""
        return replace(self, rows=self.rows.toDF(*columns))

    def selected(self, *columns: str) -> "Lookup":
        """Return a copy of the lookup with only the given columns."""
        return replace(self, rows=self.rows.select(*columns))

    def hinted(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Inner- or left-join ``df`` to this lookup, which must have one row per join key."""
        if self.is_small:
            return df.join(self.hinted(), list(keys), how)
        return join_with_hot_key_broadcast(df, self.rows, keys, how)


def broadcast_if_small(lookup: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``lookup`` as a new table and add a broadcast hint if it is small enough."""
    return Lookup.of(lookup, path).hinted()


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``df`` to a ``lookup`` of any size with one row per join key.

    The lookup is written out and measured. If small enough, it is broadcast to avoid shuffling
    ``df``.
    """
    return Lookup.of(lookup).join(df, keys, how)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for the hot keys in ``df``, found eagerly with a frequent-items sketch."""
    # Equal keys only hash to the same value if their types match on both sides of the join.
    key_hash = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in keys)
    )
    top_k = F.call_function(
        "approx_top_k", key_hash, F.lit(MAX_HOT_KEYS), F.lit(10 * MAX_HOT_KEYS)
    )
    counts, total_rows = df.agg(top_k, F.count("*")).first()
    hot_hashes = [value for value, count in counts if count * MAX_HOT_KEYS > total_rows]
    return key_hash.isin(hot_hashes) if hot_hashes else F.lit(False)


def join_with_hot_key_broadcast(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``df`` to a large ``lookup`` with one row per join key.

    The few lookup rows for hot keys are broadcast, so rows with those keys are not shuffled.
    """
    is_hot = has_hot_key(df, keys)
    hot_joined = df.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), list(keys), how
    )
    return hot_joined.union(df.filter(~is_hot).join(lookup, list(keys), how))


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_salts: Column,
    spread: Column,
) -> DataFrame:
    """Inner-join with salting, hashing ``spread`` to split each ``left`` key ``num_salts`` ways.

    ``num_salts`` must depend only on the join keys. ``right`` is replicated for each salt value.
    """
    salted = left.withColumn("_part", F.pmod(F.xxhash64(spread), num_salts))
    replicated = right.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts.cast("long") - 1))
    )
    return salted.join(replicated, [*keys, "_part"]).drop("_part")


def join_skew_aware(
    df: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    spread: Column,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Inner-join ``df`` to ``lookup``, broadcasting it if small and salting hot keys otherwise.

    ``lookup`` may have any number of rows per key. If ``df`` is expensive to compute twice, pass a
    cheaper ``sample`` for hot key detection.
    """
    if lookup.is_small:
        return df.join(lookup.hinted(), list(keys))
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(
        has_hot_key(df if sample is None else sample, keys), num_tasks
    ).otherwise(1)
    return join_salted(df, lookup.rows, keys, num_salts, spread)
