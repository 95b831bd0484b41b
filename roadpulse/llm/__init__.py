"""Operators that prepare text corpora for training language models.

Every module holds one operator with a general interface over DataFrames, and
the job that applies it to the tables of a data folder.  Nothing else in the
library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job: executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
