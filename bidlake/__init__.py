"""Spark pipelines that build tables, reports and models from a paginated feed of versioned procurement filings."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run on executors by value, so the package does not need
# to be installed on the worker nodes.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
