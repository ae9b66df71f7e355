"""Load, label, audit and analyse GPS recordings with Spark."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
