"""Corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text``, and read only the columns they explicitly name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
