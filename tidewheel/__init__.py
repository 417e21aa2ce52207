"""PySpark jobs for operational data.

``plans`` and ``streaming`` contain the jobs. They are composed from ``sources`` (readers), ``functions``
(column expressions), ``operators`` (table transformations) and ``sinks`` (writers).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
