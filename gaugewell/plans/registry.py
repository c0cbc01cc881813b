"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from gaugewell.plans.anomalies import queries as anomalies
from gaugewell.plans.ingestion import queries as ingestion
from gaugewell.plans.learning import queries as learning
from gaugewell.plans.live import queries as live
from gaugewell.plans.monitoring import queries as monitoring
from gaugewell.plans.quality import queries as quality
from gaugewell.plans.rollups import queries as rollups
from gaugewell.plans.upkeep import queries as upkeep


def discover_queries() -> dict[str, Callable]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            ingestion,
            live,
            quality,
            upkeep,
            monitoring,
            rollups,
            anomalies,
            learning,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def writes_tables(query: Callable) -> bool:
    """Return whether the query accepts an ``output`` directory."""
    return "output" in inspect.signature(query).parameters
