"""Word statistics over ordered collections of text, on Spark.

Python code that runs on executors (the running-median kernel, ASCII folding,
stream state functions) is shipped with each task: the package is registered
with PySpark's cloudpickle to be pickled by value, so executors need not have
it installed or on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
