"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a document table; ``jobs`` applies them to
a folder of tables.  Functions that run on workers are shipped by value, so
executors need this package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
