"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Documents are rows with a long `doc_id` and a string `text`. Reporting operators return only `doc_id` and their
own output columns, one row per input row, so other input columns never collide with the results. Operators that
filter or rewrite documents preserve the input columns. See `README.md` in this directory for an overview of each.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
