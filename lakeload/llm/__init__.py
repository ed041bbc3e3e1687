"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package. Its functions are pickled by value, so executors need NumPy,
PyArrow, xxhash and zstandard but do not need lakeload installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
