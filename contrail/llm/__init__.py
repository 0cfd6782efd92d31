"""Operators that prepare training text: tokens, quality, duplicates, personal data, web pages.

Executors need pandas, numpy and pyarrow but not this package: functions
that run in Python workers are shipped to them by value.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
