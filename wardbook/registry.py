"""Registry of jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "audits",
    "jobs",
    "linkage",
    "models",
    "plans",
    "reports",
    "sources",
    "streaming",
)
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a job entry point: a function that takes a session and an input directory and returns a DataFrame."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Discover all hospital data jobs and return them keyed by name, ordered by module."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.iter_modules(
            [str(Path(__file__).parent / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda entry: entry[1].__module__))
