"""Registry of runnable queries and jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattledger.plans import (
    dashboard,
    documents,
    exports,
    health,
    incremental,
    landed,
    learning,
    market,
    readings,
    refresh,
    reports,
    study,
)
from wattledger.streaming import market as live_market
from wattledger.streaming import meters, outlook

_JOB_MODULES = (
    refresh,
    reports,
    dashboard,
    readings,
    health,
    study,
    market,
    exports,
    documents,
    landed,
    incremental,
    learning,
    meters,
    outlook,
    live_market,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public job-module functions whose first parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
