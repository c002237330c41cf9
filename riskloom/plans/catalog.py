"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in each subpackage's ``jobs`` module, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.ispkg:
            module = importlib.import_module(
                f"{plans.__name__}.{module_info.name}.jobs"
            )
            for name, member in vars(module).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module.__name__
                    and not name.startswith("_")
                ):
                    jobs[name] = member
    return jobs


def purpose(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
