"""Text preprocessing for LLM training: extraction, filtering, deduplication, redaction and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise, they return one row
per input row, treat null text as an empty string, pass through extra columns, and overwrite any column that has the
same name as an output column. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
