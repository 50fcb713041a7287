"""Operators that prepare a text corpus for language-model training. The rest of the library does not use them."""

import sys

from pyspark import cloudpickle

# Serialize this package by value with each task, so executors need numpy and pyarrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
