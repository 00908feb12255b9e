"""Catalog of named queries: public functions in the job modules that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from racklake import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all query functions and return them keyed by name."""
    return {
        name: member
        for package in (plans, streaming)
        for _, module_name, _ in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
        for name, member in vars(importlib.import_module(module_name)).items()
        if inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
