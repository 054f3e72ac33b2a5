"""Job registry that maps each job name to its `run_<name>(spark, data_dir, ...)` function."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "brokerbook.ingest",
    "brokerbook.models",
    "brokerbook.plans",
    "brokerbook.streaming",
)
_JOB_PREFIX = "run_"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Jobs treat the store at `data_dir` as read-only and write only to `output`."""
    packages = map(importlib.import_module, _JOB_PACKAGES)
    module_infos = [
        info
        for pkg in packages
        for info in pkgutil.walk_packages(pkg.__path__, f"{pkg.__name__}.")
    ]
    modules = [importlib.import_module(info.name) for info in module_infos]
    return {
        name.removeprefix(_JOB_PREFIX): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(_JOB_PREFIX) and function.__module__ == module.__name__
    }
