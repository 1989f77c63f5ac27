"""Prepare a text corpus for language model training.

The operators take *documents*: a DataFrame with an integer ``doc_id`` column and a ``text`` column.
They select only the columns they need, so extra columns cannot cause name collisions. Unless
documented otherwise, an operator returns one row per input row, treats null text as an empty
string, and returns an empty result with the usual schema for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
