"""Job discovery. A job is a public function in a job package whose required parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = ("hubscape.plans", "hubscape.streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed and sorted by name."""
    jobs = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``module``, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and _is_job(name, job)
    }


def _is_job(name: str, function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return not name.startswith("_") and required == ["spark", "data_dir"]
