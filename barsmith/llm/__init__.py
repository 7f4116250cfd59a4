"""Operators that prepare text, page and embedding collections for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers by value, so tasks run
# whether or not the package is installed where the executors run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
