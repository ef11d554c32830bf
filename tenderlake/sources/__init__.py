"""Data sources: staged tables, raw CSV, ZIP and text files, and the web service."""

import sys

from pyspark import cloudpickle

# This package contains the few Python functions that run on executors. Pickle them by value so that executors
# need PyArrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
