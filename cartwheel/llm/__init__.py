"""Operators that prepare text corpora for language-model training.

Their task functions travel to the executors by value, so a cluster runs them
without having this package installed on every machine.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
