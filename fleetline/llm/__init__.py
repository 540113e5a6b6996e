"""Preparation of language-model training text: scoring, filtering, deduplication, privacy, packing and sharding."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
