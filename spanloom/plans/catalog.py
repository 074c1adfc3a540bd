"""Registry of jobs by name, used by the CLI and other schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spanloom.plans import (
    applications,
    cluster,
    dashboard,
    exports,
    learning,
    stores,
    streams,
    structure,
    users,
    views,
)

_MODULES = (
    views,
    dashboard,
    stores,
    exports,
    users,
    applications,
    cluster,
    structure,
    learning,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
