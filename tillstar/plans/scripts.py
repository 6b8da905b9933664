"""Run a user-supplied SQL script and save its results."""

import re
from collections.abc import Callable, Iterator
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tillstar.operators.frames import dedupe_column_names
from tillstar.sources.outputs import save
from tillstar.star import Star

T = TypeVar("T")

# Spark SQL tokens in which a semicolon is not a delimiter: raw and regular strings, quoted identifiers, line comments.
_TOKEN = re.compile(
    r"""\b[rR](?:'[^']*'|"[^"]*") | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\r\n]* | /\* | \S""",
    re.VERBOSE | re.DOTALL,
)
_COMMENT_DELIMITER = re.compile(r"/\*|\*/")


class ScriptError(RuntimeError):
    """Raised when a statement in a SQL script fails."""


def split_statements(script: str) -> Iterator[str]:
    """Split a script on semicolons outside quotes and comments, skipping empty statements."""
    start = position = comment_depth = 0
    has_code = False
    while token := (_COMMENT_DELIMITER if comment_depth else _TOKEN).search(
        script, position
    ):
        position = token.end()
        if token[0] in ("/*", "*/"):
            comment_depth += 1 if token[0] == "/*" else -1
        elif token[0] == ";":
            if has_code:
                yield script[start : token.start()].strip()
            start, has_code = position, False
        elif not token[0].startswith("--"):
            has_code = True
    if has_code or comment_depth:
        yield script[start:].strip()


def run_script(
    star: Star, script: str, handle_result: Callable[[DataFrame, str], T]
) -> list[T]:
    """Run the statements in order against the warehouse views, passing each result and its name to ``handle_result``.

    Results are named result_1, result_2 and so on. The first statement that fails raises :class:`ScriptError`.
    """
    star.register_views()
    results = []
    for statement_no, statement in enumerate(split_statements(script), 1):
        try:
            results.append(
                handle_result(
                    star.sales.sparkSession.sql(statement), f"result_{statement_no}"
                )
            )
        except (PySparkException, Py4JJavaError) as error:
            raise ScriptError(
                f"statement {statement_no} failed: {statement}\n{error}"
            ) from error
    return results


def save_results(star: Star, script: str, out_dir: str) -> list[DataFrame]:
    """Save each statement's full result, overwriting previous output, and return the results read back from storage.

    Results without columns, such as from CREATE VIEW, are not saved. Duplicate column names are numbered.
    """

    def save_result(df: DataFrame, name: str) -> DataFrame:
        return save(_make_parquet_compatible(df), out_dir, name) if df.columns else df

    return run_script(star, script, save_result)


def _make_parquet_compatible(df: DataFrame) -> DataFrame:
    """Rename duplicate columns and cast untyped NULL columns to string, since Parquet supports neither."""
    renamed = df.toDF(*dedupe_column_names(df.columns))
    void_indices = (i for i, (_, dtype) in enumerate(renamed.dtypes) if dtype == "void")
    return renamed.withColumns(
        {renamed.columns[i]: renamed[i].cast("string") for i in void_indices}
    )
