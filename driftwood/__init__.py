"""driftwood: Spark-native monitoring, evaluation and dataset jobs for machine-learning and language-model data.

Every operator is a function from DataFrames to a DataFrame, built from Spark's own relational operators so that
Catalyst can prune columns, push filters into the scan and pick join strategies. Jobs in ``driftwood.plans`` read a
folder of Parquet tables and compose those operators into the monitoring, tracing, benchmark, scoring, retrieval and
forecasting workflows.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python workers receive the package's functions by value, so pandas functions run on executors that do not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
