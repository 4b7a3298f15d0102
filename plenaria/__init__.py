"""Bill tracking and analytics for city-council transcripts, on Apache Spark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations,
``plans`` and ``streaming`` contain the jobs that write tables, and ``queries`` runs them on a
directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so this package does not have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
