"""Spark pipelines that build a star schema, reports and forecasts from parking and weather feeds."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so this package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
