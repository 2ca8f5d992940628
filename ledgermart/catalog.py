"""Every query by name. Each is a function of a session and a folder of the bank's tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from ledgermart.analytics import queries as analytics
from ledgermart.incremental import queries as incremental
from ledgermart.learning import queries as learning
from ledgermart.marts import queries as marts
from ledgermart.plans import queries as plans
from ledgermart.quality import queries as quality
from ledgermart.sources import queries as sources
from ledgermart.staging import queries as staging
from ledgermart.streaming import queries as streaming

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    sources,
    staging,
    marts,
    quality,
    plans,
    incremental,
    analytics,
    learning,
    streaming,
)


def _public_functions(module: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES: dict[str, Query] = {
    name: query
    for area in _QUERY_MODULES
    for name, query in _public_functions(area).items()
}


def get_query_description(name: str) -> str:
    """What a query does, in one line."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def writes_tables(name: str) -> bool:
    """True if the query writes tables, and takes a ``warehouse_dir`` to keep them in."""
    return "warehouse_dir" in inspect.signature(QUERIES[name]).parameters
