"""Change tracking for multiple source databases, built on Spark DataFrames.

For every registered table, Tidemark reports which keys were inserted, updated or deleted since the
last extraction, and maintains the registry and logs that make the results reproducible.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
