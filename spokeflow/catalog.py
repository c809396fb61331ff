"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from spokeflow.plans import (
    autoregression,
    cubes,
    demand,
    features,
    forecasting,
    ingest,
    preparation,
    series,
    serving,
    stations,
    trips,
)
from spokeflow.streaming import status as status_streams
from spokeflow.streaming import trips as trip_streams

Job = Callable[..., DataFrame]

MODULES = (
    ingest,
    trips,
    stations,
    features,
    preparation,
    series,
    demand,
    forecasting,
    autoregression,
    serving,
    cubes,
    trip_streams,
    status_streams,
)


def _is_job_function(member: object, module: ModuleType) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module.__name__
        or member.__name__.startswith("_")
    ):
        return False
    params = inspect.signature(member).parameters.values()
    return [param.name for param in params if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


def get_jobs() -> dict[str, Job]:
    """Return the public functions in ``MODULES`` that require only ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if _is_job_function(member, module)
    }
