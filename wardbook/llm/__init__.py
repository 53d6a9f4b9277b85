"""Prepare text and embeddings as training data for language models.

The operators take and return DataFrames or columns; ``queries`` applies each to the tables in a corpus directory.
Nothing else in wardbook depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
