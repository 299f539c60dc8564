"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise, they all follow these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- IDs may be null or non-unique. Every input row is processed, including duplicates.
- Other columns pass through, and an output column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only
  requires rerunning its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
