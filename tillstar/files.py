"""Directory utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

_PATH_SENTINEL = "////"


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a plain path, a path object or a URI."""
    return posixpath.join(str(folder), *names)


def find_missing_columns(df: DataFrame) -> list[str]:
    """Return the columns in a Parquet scan's declared schema that are missing from its files.

    Like Spark's schema inference, this checks only one file, but it reads the footer without triggering a job.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return []
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(files[0])
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsparkSession.sessionState().newHadoopConf(), path)
        .getFileMetaData()
        .getSchema()
    )
    return [column for column in df.columns if not schema.containsField(column)]


class Folder:
    """A directory that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._jvm = spark._jvm
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._locate().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _locate(self, *names: str):
        return self._path_class(join(self.path, *names))

    def uri(self) -> str:
        """Return the fully qualified URI, for code that does not know the session's default file system."""
        return self._system.makeQualified(self._locate()).toUri().toASCIIString()

    def create(self) -> None:
        self._system.mkdirs(self._locate())

    def exists(self, *names: str) -> bool:
        return self._system.exists(self._locate(*names))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as a single string, because each JVM call costs a round trip.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._locate())
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString(
            _PATH_SENTINEL
        )
        return sorted(
            posixpath.basename(path) for path in listing.split(_PATH_SENTINEL) if path
        )

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        if self.exists(target) or not self._system.rename(
            self._locate(source), self._locate(target)
        ):
            raise OSError(f"cannot rename {source} to {target} in {self.path}")

    def read_text(self, *names: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._locate(*names))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small new file atomically."""
        with self.staging() as staging_name:
            stream = self._system.create(self._locate(staging_name), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.rename(staging_name, name)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique staging name that Spark readers ignore. Anything left there is deleted on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._system.delete(self._locate(name), True)

    def temporary(self, prefix: str, exit_stack: ExitStack | None = None) -> str:
        """Create a subdirectory and return its path. It is deleted when ``exit_stack`` closes or the application ends."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._locate(name))
        self._system.deleteOnExit(self._locate(name))
        if exit_stack:
            exit_stack.callback(self._system.delete, self._locate(name), True)
        return join(self.path, name)
