"""Stock-quote ingestion, storage, serving and analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few NumPy kernels with their tasks so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
