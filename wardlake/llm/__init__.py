"""Prepare training data for language models: filtering, deduplication and tokenization.

Nothing else in the library imports this package. Its functions are pickled by value and sent to
the executors with their tasks, so the library only needs to be installed on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
