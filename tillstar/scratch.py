"""Intermediate results on the shared storage named by ``spark.checkpoint.dir``.

Nothing here lives on an executor's own disk, so losing executors loses none of it.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstar.files import Folder, join
from tillstar.session import is_local

_current_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_lifetime", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and scratch tables.

    Only a local session may leave it unset. It then defaults to a temporary folder removed on application exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = Folder(
            spark, "file:" + spark._jvm.System.getProperty("java.io.tmpdir")
        ).temporary("tillstar")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage, removed when its :func:`scratch_scope` or the application exits."""
    return Folder(spark, get_shared_folder(spark)).temporary(
        f"tillstar-{label}", _current_scope.get()
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders and tables that the current thread created inside the block.

    A multi-step job then needs storage for only one step at a time. Write results that must outlive the
    scope to a folder created outside it.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_current_scope.reset, _current_scope.set(cleanup_stack))
        yield


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Use this for summaries and iteration state."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(
    frame: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Use this for large results that are read several times: reads benefit from column pruning, and Spark knows
    the actual size when choosing a join strategy. ``compression`` defaults to the session's Parquet codec.
    """
    path = join(create_scratch_folder(frame.sparkSession, label), "rows")
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
