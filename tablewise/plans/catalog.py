"""Discovery of built-in jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tablewise import plans


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` whose first parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_public_definition = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if is_public_definition and list(inspect.signature(function).parameters)[
            :2
        ] == ["spark", "data_dir"]:
            jobs[name] = function
    return jobs


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from every module under ``tablewise.plans``, keyed by name."""
    modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name: job
        for module in modules
        for name, job in get_module_jobs(importlib.import_module(module.name)).items()
    }
