"""Operators that turn a text corpus into training data for language models.

Task code is pickled by value, so executors need the third-party dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
