"""Prepare text corpora for training language models: extract, score, deduplicate and mix.

Operators take and return DataFrames. Document tables have ``text`` and integer ``doc_id`` columns.
Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the normal output schema.
- Other columns are ignored, and are overwritten if they share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
