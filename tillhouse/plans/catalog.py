"""Registry of the predefined jobs."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    audits,
    history,
    ingest,
    learning,
    loads,
    reports,
    serving,
    steps,
    streams,
)

_MODULES = (loads, ingest, serving, reports, history, audits, streams, learning, steps)


def get_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
