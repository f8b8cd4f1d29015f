"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Both are nullable, and
duplicate rows and IDs are allowed. Operators that annotate or filter a corpus preserve its other columns;
an output column overwrites an input column of the same name. The rest of the library does not depend on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
