"""Domain-agnostic DataFrame transformations."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
