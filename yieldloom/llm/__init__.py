"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- they process texts of any length in full, treat null text as empty and return no rows for empty input;
- those named ``with_...`` preserve all rows, including duplicates, and all input columns, overwriting
  a column only if it has the same name as an output column.

This package's NumPy code is pickled by value with the tasks, so the package need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
