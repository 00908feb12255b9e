"""A Spark data lake for equipment rack climate readings: ingestion, reports, lookups and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
