"""Job discovery.

A job is any public function in ``JOB_PACKAGES`` whose first parameters are ``spark`` and
``data_dir``, the raw tables directory. Jobs that persist output also take a ``warehouse``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = "ingest quality features labels store models targeting sketches streaming plans".split()


def discover_jobs() -> dict[str, Job]:
    jobs = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and parameters(function)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def parameters(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


def _iter_job_modules() -> Iterator[ModuleType]:
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)
