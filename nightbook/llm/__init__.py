"""Prepare a text corpus for training: extraction, filtering, deduplication, mixing and vector search.

Every text operator takes a DataFrame and returns the same rows with result columns added. Input columns
pass through regardless of name, except that one with the same name as a result column is replaced. Vector
searches return ids and scores. Empty input produces an empty result. Ids are integers and may be null or
duplicated.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
