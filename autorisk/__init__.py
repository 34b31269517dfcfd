"""Vehicle complaint analytics on Spark.

Functions of this package that run inside tasks travel with the job, so the
workers of a cluster need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
