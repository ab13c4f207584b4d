"""Catalog of the predefined queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from costloom.audit import queries as audit
from costloom.ledger import queries as ledger
from costloom.models import queries as models
from costloom.plans import queries as plans
from costloom.reports import queries as reports
from costloom.sources import queries as sources
from costloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the `queries` modules by name. Each takes a session and a data directory."""
    return {
        name: member
        for module in (sources, plans, ledger, reports, audit, streaming, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
