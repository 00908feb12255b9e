"""Ordered validation checks that report the first failure."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )


def all_checks_pass(checks: Mapping[str, Column]) -> Column:
    """Return whether all checks pass. Null checks count as failures; the result is never null."""
    return reduce(and_, checks.values()).eqNullSafe(True)
