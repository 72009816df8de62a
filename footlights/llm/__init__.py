"""Operators that turn a large text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
