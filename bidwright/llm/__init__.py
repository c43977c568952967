"""Operators that prepare text for training language models: filtering, deduplication, mixing, packing and search.

Unless documented otherwise, an operator returns one row per input row, including duplicates, and preserves
the input columns. An output column overwrites an input column of the same name, and internal columns never
collide with input columns. Texts are never truncated, regardless of length.

Task code is pickled by value, so executors need its dependencies but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
