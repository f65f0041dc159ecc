"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast.plans import (
    campaigns,
    dashboard,
    evaluation,
    insights,
    intake,
    members,
    modelling,
    retention_run,
    scoring,
    segmentation,
    streams,
    targeting,
)

Job = Callable[..., DataFrame]

_MODULES = (
    retention_run,
    intake,
    members,
    segmentation,
    modelling,
    scoring,
    targeting,
    evaluation,
    campaigns,
    insights,
    dashboard,
    streams,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` that take ``spark, data_dir`` first."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {name: job for module in _MODULES for name, job in discover_jobs(module).items()}
