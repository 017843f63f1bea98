"""Registry of jobs that can be run by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from parcelflow import models, plans, streaming

Job = Callable[..., DataFrame]
_AnyJob = TypeVar("_AnyJob", bound=Job)

_job_registry: dict[str, Job] = {}


def job(function: _AnyJob) -> _AnyJob:
    """Register a function that takes a SparkSession and a data directory as a job.

    Its keyword-only parameters become CLI options.
    """
    _job_registry[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
