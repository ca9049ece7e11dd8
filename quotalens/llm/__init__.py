"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; `jobs` applies them to a folder of
tables. Functions that run inside Python tasks are serialized by value, so the
executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
