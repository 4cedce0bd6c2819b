"""Operators that turn a raw text corpus into language-model training data.

Every operator takes and returns DataFrames.  Functions of this package that
run inside Spark tasks travel with the task, so executors need no installed
copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
