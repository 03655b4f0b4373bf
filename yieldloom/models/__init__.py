"""Yield models, trained and applied by Spark jobs.

``trees``, ``shapley`` and ``network`` contain the NumPy routines that each task runs on its partition.
They are pickled by value with the tasks, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

from yieldloom import settings

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(settings)
