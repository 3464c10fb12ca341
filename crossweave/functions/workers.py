"""Makes the library's Python kernels runnable on executors that do not have it installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so that executors do not need to import the module."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
