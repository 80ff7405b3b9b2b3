"""Operators that prepare text and embedding corpora for model training.

Each module holds one operator over DataFrames; jobs.py applies them to the
tables of a corpus folder. The functions that run inside tasks travel with the
job, so executors need only PySpark, NumPy, PyArrow, regex and xxhash.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
