"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallycast.queries import (
    features,
    ingest,
    monitoring,
    profiles,
    quality,
    scoring,
    stages,
    streams,
    training,
    updates,
)

_MODULES = (
    ingest,
    features,
    updates,
    training,
    scoring,
    monitoring,
    quality,
    profiles,
    streams,
    stages,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
