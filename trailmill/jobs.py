"""Registry of runnable jobs, keyed by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trailmill.plans import (
    geography,
    labeling,
    loading,
    maintenance,
    models,
    movement,
    quality,
    questions,
    relations,
    sharing,
)
from trailmill.streaming import ingest, presence, tracks, watch

_MODULES = (
    loading,
    maintenance,
    labeling,
    questions,
    movement,
    quality,
    geography,
    relations,
    sharing,
    models,
)
_STREAM_MODULES = (ingest, tracks, presence, watch)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES + _STREAM_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
