"""barforge: Spark-native analytics for price-bar (OHLCV) series.

Operators take and return DataFrames keyed by ``symbol`` and ordered by
``ts``; nothing runs until an action. See the README for the job catalogue.
"""

from pyspark import cloudpickle

import barforge as _self

# Grouped-map kernels are plain functions of this package. Pickling the
# package by value ships them with each task, so executors need no install.
cloudpickle.register_pickle_by_value(_self)

__version__ = "0.1.0"
