"""Explain and predict the popularity of songs in a large catalogue, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors need only NumPy and PyArrow
# rather than an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
