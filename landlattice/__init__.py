"""Vector and raster analytics as plain Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
