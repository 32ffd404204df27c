"""Helpers for the few steps that run Python code on executors."""

from types import ModuleType

from pyspark import cloudpickle


def register_module_by_value(module: ModuleType) -> None:
    """Pickle a module's functions by value, so the module does not need to be installed on executors.

    This does not apply to broadcast variables, which must therefore hold plain data such as Arrow tables.
    """
    cloudpickle.register_pickle_by_value(module)
