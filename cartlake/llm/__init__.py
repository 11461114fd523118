"""Operators that turn web pages and raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Words are delimited by ASCII
whitespace: space, tab, line feed, vertical tab, form feed and carriage return.

This package is pickled by value, so executors need its dependencies installed but not cartlake itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
