"""edgeworks: Spark-native jobs for web-access logs, word counts and card transactions.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, aggregates, windows, joins and stateful streaming operators, so the
same code runs on a table or a stream and on one machine or a cluster.

The few Python functions that run inside tasks (pandas batch functions and
stateful stream functions) are shipped to executors by value, so executors do
not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
