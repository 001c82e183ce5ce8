"""Spark jobs that build tables and price models from raw housing listings and city statistics."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
