"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its docstring says otherwise:

- null texts are treated as empty, and long texts are never truncated;
- a null ``doc_id`` is a valid id that sorts last;
- rows that share a ``doc_id`` are versions of one document, and each gets its own output row;
- empty input produces an empty result with the usual schema;
- other columns are never read, but are overwritten by output columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle all submodules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
