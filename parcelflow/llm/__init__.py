"""Operators that prepare text corpora and embeddings for training language models.

Functions that run inside tasks are pickled by value, so executors need the third-party
dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
