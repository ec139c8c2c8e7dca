"""Text corpus preparation for LLM training: extraction, filtering, deduplication, tokenization and packing.

Operators take and return DataFrames; `jobs` applies them to the tables in a data directory. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
