"""Helpers for controlling where expressions are evaluated in the query plan."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, col_name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression only once per row.

    Catalyst inlines a projected expression into every downstream filter that uses it, which would
    parse a payload once per predicate. Wrapping it in a generator acts as an optimization barrier.
    """
    return df.withColumn(col_name, F.explode(F.array(expression)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
