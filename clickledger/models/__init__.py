"""Models fitted on the stored tables.

Spark first aggregates the rows into the counts that a model needs. The few fits that run in NumPy
use only these aggregates, never individual sessions.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
