"""Job discovery. A job is any public function in the job packages whose first parameter is ``spark``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from mailsift import plans, streaming


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs keyed by name, in definition order within each module."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if not name.startswith("_") and _is_job(member, module_info.name):
                    jobs[name] = member
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    is_module_function = inspect.isfunction(member) and member.__module__ == module_name
    return (
        is_module_function
        and next(iter(inspect.signature(member).parameters), None) == "spark"
    )
