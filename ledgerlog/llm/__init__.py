"""Prepare text corpora for training language models: filter, deduplicate, score and tokenize.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, they all handle edge cases the same way:

* Null text is treated as empty. Texts are never truncated, regardless of length.
* Rows with a null ``doc_id`` are ignored and produce no output.
* Duplicate rows each produce the same result. Rows with the same ``doc_id`` but different text
  are distinct documents, ordered by a hash of their text.
* Other columns are never read, so they cannot cause name collisions.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each job, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
