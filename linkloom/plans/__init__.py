"""Predefined analyses of a page collection.

Every public function in the modules below takes ``(spark, data_dir)``, where ``data_dir`` is the
directory of a ``Collection``, and returns a DataFrame. Analyses that can be expressed in plain SQL
have a DuckDB reference query in a constant named ``<FUNCTION_NAME>_SQL``. The tests verify that
both produce the same result.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans import (
    changes,
    graph,
    leagues,
    links,
    reports,
    saved_runs,
    steps,
    streams,
    titled_pages,
    titles,
)

Analysis = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    steps,
    titles,
    links,
    leagues,
    titled_pages,
    saved_runs,
    changes,
    streams,
    graph,
)


def analyses() -> dict[str, Analysis]:
    """Return all analysis functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
