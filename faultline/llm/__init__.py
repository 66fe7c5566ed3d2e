"""Preparing text corpora for language-model training.

Each module holds one operator.  An operator takes DataFrames and column names,
reads only the columns it is told to, and returns a table keyed by the caller's
row id, so other columns of the input never matter.  ``queries`` applies each
operator to the tables of a folder.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Tasks carry the operators' code with them, so executors need no copy of the library.
register_pickle_by_value(sys.modules[__name__])
