"""Spark jobs for partitioned tables: loading, quality, statistics, run history, lineage and freshness."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
