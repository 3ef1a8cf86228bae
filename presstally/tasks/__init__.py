"""Small `mapInArrow` helpers, the only Python code that reports run on executors.

They import nothing from the rest of the package and are pickled by value with the tasks that use
them, so the package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
