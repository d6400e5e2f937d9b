"""Integrity checks, training, scoring and evaluation of labelled sentence pairs on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle task-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
