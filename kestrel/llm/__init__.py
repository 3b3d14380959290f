"""Preparation of language-model training data: filters, de-duplication, mixing, formatting, tokenizing.

Nothing outside this package imports it.  ``jobs`` holds the jobs over stored tables; every other
module is an operator from DataFrames to a DataFrame.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors are sent there by value, so only the machine that starts a job
# needs this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
