"""Text corpus preparation for LLM training: filtering, deduplication, tokenisation, packing and sharding."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
