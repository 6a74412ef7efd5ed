"""Row-level building blocks: SQL expressions, and the NumPy helpers that run inside tasks."""

import sys

from pyspark import cloudpickle

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
