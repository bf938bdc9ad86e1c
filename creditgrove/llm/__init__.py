"""Preparing a text corpus for training language models: filtering, deduplication, scoring and tokenisation.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. They share these rules:

- Other columns pass through untouched. One that has the name of a result column is replaced by the result.
- A table without rows gives a result without rows.
- Texts are processed whole. The memory of a task grows with its longest text, not with the corpus.
- Repeated rows each get the same result. Where documents are counted or ranked, rows that share an id are one
  document, and so are all rows without an id, which come last.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
