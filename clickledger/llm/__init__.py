"""Operators that turn a crawled corpus into training data for language models.

All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated on read.
- Empty input produces an empty result with the usual schema.
- Rows with a null ID are dropped because they cannot be referenced.
- Only the columns named in an operator's docstring are read, so others may have any name.
- Intermediate results are written to ``spark.checkpoint.dir`` so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
