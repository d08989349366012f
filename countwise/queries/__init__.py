"""Predefined queries over a directory of Parquet tables.

Each query takes a Spark session and the data directory, and returns a DataFrame. Queries that write
output use a new directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql``
module with equivalent DuckDB SQL where the query can be expressed in SQL; tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from countwise.queries import (
    classification,
    evaluation,
    maintenance,
    preparation,
    smoothing,
    streams,
    training,
    variants,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    preparation,
    training,
    classification,
    evaluation,
    smoothing,
    variants,
    maintenance,
    streams,
)


def get_catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query) and query.__module__ == module.__name__
    }


def get_query(name: str) -> Query:
    """Look up a query by name."""
    catalog = get_catalog()
    if name not in catalog:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(catalog))}"
        )
    return catalog[name]
