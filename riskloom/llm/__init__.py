"""Text corpus preparation for language-model training: filtering, deduplication, sanitising, mixing and packing.

Operators take DataFrames with ``doc_id`` and ``text`` columns and ignore any columns they do not reference.
``queries`` applies each operator to the tables in a data directory. No other part of the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
