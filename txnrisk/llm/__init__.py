"""Text corpus preprocessing for language model training.

Operators take documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return. Null text is treated as empty, and text is never truncated.
- The output has one row per input row, including duplicates, so empty input produces empty
  output.
- Other columns pass through regardless of name, except that an output column overwrites an input
  column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
