"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames
and one query function taking ``(spark, data_dir)``.

Functions that run inside tasks travel with the job, so executors need the
libraries these modules import but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
