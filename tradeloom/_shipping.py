"""Ship task-side Python code with the task itself.

Functions that run inside Spark tasks (page parsers, sketches, stateful stream handlers) live in modules registered
here, so Spark's serializer sends their code by value. Executors then need no copy of this package on their path,
whichever directory or environment the application was started from.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
