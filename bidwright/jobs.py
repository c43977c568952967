"""Discovery of the jobs that can be run by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from bidwright import learning, plans, streaming

Job = Callable[..., DataFrame | None]


def discover_jobs() -> dict[str, Job]:
    """Find all public functions in the job packages whose first two parameters are `spark` and `data`."""
    jobs = {}
    for package in (streaming, plans, learning):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in getmembers(
                import_module(module_info.name), isfunction
            ):
                is_job = list(signature(function).parameters)[:2] == ["spark", "data"]
                if (
                    is_job
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs
