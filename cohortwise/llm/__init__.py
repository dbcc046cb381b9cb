"""Text corpus preprocessing for LLM training: filtering, deduplication, scoring, redaction and mixing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed. They still need numpy, pyarrow and xxhash.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
