"""Plain functions over one source text, for use inside Spark tasks.

They travel with the task, so executors need no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
