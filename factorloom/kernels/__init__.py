"""Numeric kernels that run inside Spark tasks on Arrow batches.

Each module is self-contained and pickled by value with the task, so the library doesn't
have to be installed on the executors.
"""

from pyspark import cloudpickle

from factorloom.kernels import risk_parity, rolling_correlation, union_find

for _module in (risk_parity, rolling_correlation, union_find):
    cloudpickle.register_pickle_by_value(_module)
