"""Operators that turn crawled pages and documents into training data for language models.

All operators follow these conventions; each operator's docstring covers its own edge cases.

- Null text is treated as empty, and text is never truncated, regardless of length.
- Null IDs sort last.
- Operators that add columns preserve all others. An input column with the same name as an added one is replaced.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
