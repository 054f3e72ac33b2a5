"""Text preprocessing for LLM training: filtering, deduplication, formatting, packing and sharding.

Unless documented otherwise, operators read the `doc_id` and `text` columns and follow these conventions. Null text is
treated as an empty string. Text is processed in full regardless of length. Null or duplicate `doc_id` values are
passed through, and each row is evaluated on its own text. Other columns are never read, regardless of their names.
Empty input produces empty output.

Most operators scan their input more than once to avoid shuffling text, so the input should ideally be materialized.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
