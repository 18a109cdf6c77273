"""Operators that turn a raw text corpus into training data for language models.

Most take a DataFrame of documents with an integer `doc_id` and a string `text`. Extra columns never affect the result,
regardless of their names. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need it installed. This only works
# as long as task code references nothing in the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
