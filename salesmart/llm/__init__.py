"""Text preprocessing for language-model training: filtering, deduplication and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
