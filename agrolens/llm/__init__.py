"""Operations of a training-data pipeline: language, licenses, personal data, near copies, mixing, scoring.

Every operator takes and returns DataFrames; its module's docstring states the method, its parameters and
what it returns for missing, empty and repeated rows. Functions that run in Python tasks are sent to the
executors by value, so only the libraries they use (numpy, pyarrow, xxhash, zstandard, pyahocorasick) need
to be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
