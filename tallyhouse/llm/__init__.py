"""Operators that prepare a text corpus for training language models.

Each takes and returns DataFrames; :mod:`tallyhouse.llm.jobs` applies them to stored tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
