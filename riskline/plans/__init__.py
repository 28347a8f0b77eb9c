"""Named queries that run each job and analysis against the tables in a data directory.

Each query takes `(spark, data_dir)` and returns a DataFrame. The directory is never modified. Jobs that write
run as dry runs: they write to scratch space and return their output. Each module has a companion
`<module>_sql` with independent DuckDB SQL reference implementations of the queries that SQL can express.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "feed",
    "scoring",
    "storage",
    "monitoring",
    "investigation",
    "streams",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the `AREAS` modules, keyed by name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
