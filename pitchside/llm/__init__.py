"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and sharding.

Operators take DataFrames of documents with a ``text`` column. Unless documented otherwise, they
preserve all input rows and columns and append their result columns, overwriting any of the same
name. Null text is treated as empty.

Code that runs in tasks is pickled by value, so executors need numpy, pyarrow, regex and xxhash
but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
