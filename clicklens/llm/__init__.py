"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents, vectors or web
pages; ``queries`` applies them to the stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers. Ship them by value, so the
# workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
