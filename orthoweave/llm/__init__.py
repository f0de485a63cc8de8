"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text``. Operators select only the columns they need,
so extra columns never collide with internal ones, and filters preserve the input schema.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
