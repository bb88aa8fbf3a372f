"""Preparation of language-model training data: filtering, deduplication, search and encoding.

Every operator takes a DataFrame and the names of its key and text columns,
reads only those columns, and returns the key with its own result columns, so
other columns of the input never clash with a result.

The functions that run inside tasks are sent along with each job, so the
executors need the libraries they use but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
