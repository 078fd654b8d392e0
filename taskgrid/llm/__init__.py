"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers travel with the job, so that the workers
# don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
