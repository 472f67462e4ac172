"""Named queries that run the library's operators and jobs against a folder of tables.

Each takes a session and that folder (see :class:`logspike.sources.tables.Tables`) and returns a
DataFrame. Queries that persist results also take ``store``, the folder for their tables, models and
checkpoints; by default a new one is created in the session's shared checkpoint folder. When a store
is reused, streams resume and maintained tables are updated. A query that writes a table or model
only once refuses to overwrite it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from logspike.plans import (
    alerts,
    baselines,
    detectors,
    feed,
    live,
    models,
    reports,
    traffic,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries in this package, keyed by name."""
    modules = (baselines, live, feed, detectors, alerts, reports, traffic, models)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
