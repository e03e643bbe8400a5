"""Operators that turn a corpus of documents into training data for language models.

See ``README.md`` in this package for the full list. All operators follow these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Operators that annotate rows preserve all input rows, including duplicates, and all columns. An output
  column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side code by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
