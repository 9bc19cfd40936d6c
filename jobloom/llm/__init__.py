"""Operators for preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to the
tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code of these modules, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
