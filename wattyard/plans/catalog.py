"""Registry of all named queries, used by the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattyard.plans import (
    energy,
    history,
    ingest,
    learning,
    live,
    load,
    packs,
    slots,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query packages, keyed by name."""
    return {
        name: query
        for module in (
            ingest,
            energy,
            history,
            live,
            load,
            slots,
            packs,
            learning,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
