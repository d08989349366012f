"""LLM training data preparation: extract, filter, deduplicate, mix and format text.

Operators read the columns listed in their docstrings and ignore all others.
Documents have an integer ``doc_id`` and a ``text``; null text is always treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
# That code, and any class it uses, must therefore not reference the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
