"""Operators that prepare text corpora for training language models.

The package is optional: nothing else in the library imports it.
"""

import sys

from pyspark import cloudpickle

# Task functions run in Python workers. Shipping this package's code with them lets the
# operators run where the package is importable on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
