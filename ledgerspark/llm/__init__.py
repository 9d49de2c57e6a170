"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents, pages or vectors and
documents what it does with nulls, empty texts and ties.  ``jobs`` applies the
operations to a folder of tables.

Functions that run inside Spark tasks are sent with their code, so executors
need the listed libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
