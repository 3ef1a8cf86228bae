"""Prepare text corpora for language model training.

Nothing else in the library depends on this subpackage. Its NumPy code is pickled by value with the
tasks that use it, so executors need the third-party libraries but not this package.

Unless an operator documents otherwise, documents have `doc_id` and `text` columns. Null text is
treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. An operator that adds columns
overwrites input columns of the same name and leaves all others unchanged.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
