"""Operators that prepare a text corpus for training language models.

Input documents have ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, including duplicate rows and rows with a null id;
- empty input produces empty output;
- extra columns, regardless of name, are ignored by reports and passed through by filters.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
