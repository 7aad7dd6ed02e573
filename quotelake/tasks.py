"""Serialization helpers for shipping Python code to executors."""

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so its functions ship with the tasks that use them.

    Executors then need only PySpark's own dependencies, and do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
