"""Operators that prepare text for training language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Per-document operators
add columns, overwriting any with the same name. Cross-document operators return a new table and
ignore any extra input columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
