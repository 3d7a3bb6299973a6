"""Climate time series on Spark: from published CSV extracts to annual marts and their analysis."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
