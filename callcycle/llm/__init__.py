"""Prepare text corpora for language-model training: filter, deduplicate, mix, encode, shard."""

import sys

from pyspark import cloudpickle

# Pickle the array-processing code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
