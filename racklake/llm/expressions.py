"""Column expression helpers shared by the operators that avoid Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may reference it many times."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct column with one field per keyword argument."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def interleave_text(segments: Column, insertions: Column) -> Column:
    """Concatenate alternating elements of two arrays into a string, starting with ``segments``."""
    return F.array_join(
        F.zip_with(segments, insertions, lambda x, y: F.concat_ws("", x, y)), ""
    )


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: x + F.nvl(F.get(acc, i - stride), F.lit(0))
        )

    last_step = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)
