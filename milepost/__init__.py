"""Milepost: batch and streaming analytics for highway position reports, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
