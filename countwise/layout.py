"""Table schemas shared across the library.

* **records**: ``features array<string>`` and, if known, ``label string``. Extra columns pass
  through. A **cell** is one non-null attribute of one record.
* **count table**: ``pos int, value string, label string, n bigint``. Each row counts the cells for
  one position, value and class. Class rows count whole records instead; they use a sentinel
  position, so they never collide with an attribute whose value is ``CLASS``.
* **probability table**: a count table with ``p double``. Class rows hold the priors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel position and value for class rows.
CLASS_POS = -1
CLASS_VALUE = "CLASS"

# Position used for every cell in position-independent models, such as bag of words.
WORD_POS = 0

ENTRY_KEY = ("pos", "value", "label")
COUNT_SCHEMA = "pos int, value string, label string, n bigint"
PROBABILITY_SCHEMA = f"{COUNT_SCHEMA}, p double"


def is_class_row() -> Column:
    """Return a predicate that matches the class rows of a count or probability table."""
    return F.col("pos") == CLASS_POS
