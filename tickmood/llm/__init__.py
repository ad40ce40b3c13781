"""Text corpus preprocessing for LLM training: extraction, scanning, deduplication, search and tokenization.

Each operator has its own module and works on DataFrames. ``queries`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
