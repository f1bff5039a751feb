"""Discover the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leadgrid.queries import (
    archive,
    daily,
    geography,
    history,
    marts,
    models,
    planning,
    quality,
    streams,
)

JOB_MODULES = (
    daily,
    planning,
    archive,
    marts,
    quality,
    geography,
    history,
    streams,
    models,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules with a DataFrame return annotation, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
