"""Streaming and batch aggregation of keyed ratings with Spark DataFrames and Structured Streaming."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
