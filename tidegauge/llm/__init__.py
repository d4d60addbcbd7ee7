"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators read ``doc_id`` (a long) and ``text`` (a string) and ignore every other column, whatever
its name. Operators that return the documents themselves pass the other columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
