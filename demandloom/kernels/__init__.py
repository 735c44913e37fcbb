"""NumPy kernels over Arrow batches for the few numerical steps that Spark SQL cannot express.

These modules import nothing from the rest of the library and are pickled by value with the tasks
that use them, so executors need NumPy and pandas but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
