"""Preparing text corpora for language models: extraction, filtering, deduplication and packing."""

import sys

from pyspark import cloudpickle

from hazemill import validation

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(validation)
