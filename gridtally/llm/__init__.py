"""Operators that turn a table of documents into training data for language models.

A document table has the columns ``doc_id`` and ``text``; mixing also reads ``source``. Any of
them may contain nulls or duplicates. When an operator passes other columns through, an output
column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
