"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, each returns one output row per input row and follows these rules:

* Null text is treated as empty, and texts are never truncated.
* Rows with the same id and text are treated as one document and all receive the same result.
  Rows with the same id but different text are distinct documents.
* Null ids sort last.
* Other columns pass through, unless overwritten by an output column with the same name.
* Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
