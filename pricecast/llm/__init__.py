"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Row-wise operators add
their output columns, replacing any of the same name, and accept null and duplicate ids.
Operators that compare rows require unique ids; see :func:`corpus.deduplicate_by_id`.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
