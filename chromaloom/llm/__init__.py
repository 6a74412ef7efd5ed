"""Prepare text corpora for language model training: extract, filter, deduplicate, score, encode and shard.

Documents are rows with an integer `doc_id` and a `text` column. Rows with the same `doc_id` are
treated as duplicates. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
