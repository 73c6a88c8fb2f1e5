"""Spark jobs that load, summarise and validate monthly prescribing data."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few helpers that run inside tasks by value, so the package
# does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
