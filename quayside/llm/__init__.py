"""Operators that prepare a text corpus for training a language model.

Input DataFrames have an integer `doc_id` and a `text` column. Each operator reads only the columns it
specifies. Operators that pass rows through overwrite input columns that share a name with their output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
