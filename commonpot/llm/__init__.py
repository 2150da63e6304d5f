"""Operators that turn a web crawl into training text for language models.

Operators take a DataFrame with an integer `doc_id` and a `text` column, and ignore other columns
unless documented otherwise. Null text is treated as empty, and empty input produces an empty
result. Functions that filter documents preserve all input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
