"""Serialisation of Python functions for executors."""

import inspect

from pyspark import cloudpickle


def register_pickle_by_value(*definitions: object) -> None:
    """Register the modules of these functions or classes to be pickled by value with each task that uses them.

    By default they are pickled by reference, which fails on executors that do not have the module installed.
    """
    for definition in definitions:
        cloudpickle.register_pickle_by_value(inspect.getmodule(definition))
