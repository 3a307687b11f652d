"""The jobs as functions from DataFrames to DataFrames."""

import sys

from pyspark import cloudpickle

# Tasks get this subpackage's code with their functions, so executors needn't have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
