"""Built-in queries. Each takes a SparkSession and the input data folder, and returns a DataFrame.

"Sales" always means transactions deduplicated by id, keeping the earliest record. Queries that write output take
an ``out_dir``, which defaults to a scratch folder that exists for the lifetime of the application.

Where a query can be expressed in SQL, ``<query>.sql`` in the same package provides a simple DuckDB reference
implementation. It documents the query, and the tests check that both return the same result.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillstar.scratch import create_scratch_folder


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name, discovered from the public functions defined in each subpackage."""
    packages = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new scratch folder if none is given."""
    return str(out_dir) if out_dir else create_scratch_folder(spark, "output")


def get_equivalent_sql(query: Callable) -> str | None:
    """Return a DuckDB statement over the input tables that is equivalent to ``query``, or None if there is none.

    SQL files may reference the tables defined in shared.sql and include other files with ``{{package/name}}``.
    """
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    return _expand_includes(
        "{{shared}}\nSELECT * FROM (\n" + sql_file.read_text("utf-8") + ")"
    )


def _expand_includes(sql: str) -> str:
    def resolve_include(match: re.Match) -> str:
        return _expand_includes(
            (files(__name__) / f"{match[1]}.sql").read_text("utf-8")
        )

    return re.sub(r"\{\{([\w/]+)\}\}", resolve_include, sql)
