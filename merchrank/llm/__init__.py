"""Preparing text for language-model training: operators on documents, web
pages and benchmark items, each in its own module.

Functions that run inside Python workers are sent there by value, so executors
need the libraries that they use but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
