"""Operators that prepare text corpora for training language models.

Functions of this package travel to Spark's tasks by value, so executors need
numpy, pandas and pyarrow but no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
