"""Text corpus preparation for language models: extraction, filtering, deduplication, formatting and mixing.

Nothing else in the library depends on this package. ``queries`` demonstrates each operator on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
