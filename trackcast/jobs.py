"""Job discovery for the command-line interface."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from trackcast import plans, streaming

# These modules contain input helpers rather than jobs.
_HELPER_MODULES = ("trackcast.plans.songs", "trackcast.streaming.runner")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public ``(spark, source, ...)`` functions in the batch and streaming packages."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
        if module_info.name not in _HELPER_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }
