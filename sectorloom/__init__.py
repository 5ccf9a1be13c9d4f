"""Sector price analytics on Spark: cleaning, indices, indicators and forecasting models."""

import sys

from pyspark import cloudpickle

from sectorloom.series import COMPANY, INDEX, SECTOR, Series

__all__ = ["COMPANY", "INDEX", "SECTOR", "Series"]
__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
