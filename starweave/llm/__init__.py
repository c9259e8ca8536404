"""Text corpus preparation for language-model training: scanning, filtering, deduplication and packing.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Every row is treated as a document,
even if its id is null or duplicated. Reports return one row per input row and ignore extra columns; filters
pass extra columns through, regardless of their names. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
