"""Discovery of the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgersift.plans import (
    behaviour,
    deliveries,
    evaluation,
    ingestion,
    network,
    population,
    scoring,
    streams,
    training,
)

QUERY_MODULES = (
    ingestion,
    behaviour,
    training,
    scoring,
    evaluation,
    population,
    network,
    deliveries,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
