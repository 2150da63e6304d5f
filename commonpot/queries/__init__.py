"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

Each query passes the stored tables to a plan, job, stream or model. Queries for a specific donor
or year take a `scope`. Queries that publish output take an `out_dir`, which defaults to a new
directory in the cluster's shared scratch space, and return the data read back from it.

Where a query can be expressed in SQL, `sql/<name>.sql` provides a DuckDB reference implementation.
It shares no code with the query, and the tests compare their results.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from commonpot.queries import (
    bundles,
    changes,
    donors,
    feeds,
    funding,
    global_fund,
    maps,
    models,
    projects,
    quality,
    streams,
)

_QUERY_MODULES = (
    funding,
    maps,
    projects,
    global_fund,
    donors,
    quality,
    feeds,
    bundles,
    changes,
    streams,
    models,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Map query names to equivalent DuckDB statements that run against views of the tables."""
    sql_files = (files(__name__) / "sql").iterdir()
    sql_by_name = {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in sql_files
    }
    shared_sql = sql_by_name.pop("shared_definitions")
    return {
        name: f"{shared_sql}\nSELECT * FROM (\n{sql})"
        for name, sql in sorted(sql_by_name.items())
    }
