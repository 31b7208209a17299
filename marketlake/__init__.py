"""A Spark data lake for daily stock prices: loading, cleaning, indicators, audits and analytics."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
