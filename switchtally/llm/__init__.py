"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column; some also read
``lang`` and ``source``. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* every input row gets a result, including duplicate rows and rows with a null or duplicate ``doc_id``;
* empty input produces an empty result with the usual schema;
* extra columns are ignored or passed through unchanged, regardless of their names.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
