"""Operators for preparing text corpora as language-model training data."""

import sys

from pyspark import cloudpickle

# Functions go to the executors with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
