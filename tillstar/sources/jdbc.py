"""Warehouse tables in a relational database, written and read by the executors over JDBC."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from math import ceil
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tillstar.files import join
from tillstar.operators.dedupe import filter_new_rows
from tillstar.operators.frames import conform_to_schema, literal_table
from tillstar.operators.ordering import add_running_totals
from tillstar.scratch import materialize, create_scratch_folder
from tillstar.session import is_local
from tillstar.sources.tables import InsertOnlyTable

log = logging.getLogger(__name__)

URL_SETTING = "spark.tillstar.jdbc.url"

_MAX_RETRIES = 2


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection, batching and parallelism settings.

    ``properties`` are JDBC connection properties such as user and password. Like the URL, they are excluded
    from ``repr``. Rows are written and committed ``batch_size`` at a time, over one connection per active
    core, so size the Spark application to match the database's capacity. A table is read over ``readers``
    connections.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 1000
    readers: int = 8

    def column_type(self, data_type: DataType) -> str:
        """Map a Spark type to a SQL type that can hold all of its values."""
        if isinstance(data_type, StringType):
            return "CLOB" if self.url.startswith("jdbc:derby:") else "TEXT"
        return data_type.simpleString()

    def create_statement(self, table: str, schema: StructType) -> str:
        """Build a CREATE TABLE statement with the first column as the primary key."""
        column_defs = ", ".join(
            f'"{column.name}" {self.column_type(column.dataType)}' for column in schema
        )
        return (
            f'CREATE TABLE {table} ({column_defs}, PRIMARY KEY ("{schema.names[0]}"))'
        )

    def reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc").options(
            url=self.url, fetchsize=10 * self.batch_size
        )
        return reader.options(**self.properties)

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator:
        """Open a connection for single statements, using Spark's connection factory so that --jars applies."""
        jvm = spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": "none"}
        )
        try:
            options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                settings
            )
            dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
            connection = dialect.createConnectionFactory(options).apply(-1)
        except (Py4JJavaError, PySparkException) as error:
            url_prefix = ":".join(self.url.split(":")[:2])
            hint = "check that it is running, the URL and credentials, and that its JDBC jar is on the class path"
            raise ConnectionError(
                f"cannot reach the {url_prefix} database: {hint}"
            ) from error
        try:
            yield connection
        finally:
            connection.close()

    def check(self, spark: SparkSession) -> None:
        """Raise ``ConnectionError`` if a database connection cannot be opened."""
        with self.connect(spark):
            pass


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[DatabaseConfig]:
    """Yield the configuration for the database at ``spark.tillstar.jdbc.url``.

    A local session without that setting falls back to a temporary embedded Derby database, which needs
    no server. The setting is required on a cluster, where executors cannot access an embedded database.
    """
    if url := spark.conf.get(URL_SETTING, None):
        yield DatabaseConfig(url)
        return
    if not is_local(spark):
        raise ConnectionError(f"no database is named: pass one or set {URL_SETTING}")
    folder = urlparse(create_scratch_folder(spark, "database")).path
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", join(folder, "derby.log")
    )
    url = f"jdbc:derby:{join(folder, 'warehouse')}"
    try:
        yield DatabaseConfig(f"{url};create=true")
    finally:
        # Derby reports a clean shutdown by refusing the connection.
        with suppress(ConnectionError):
            DatabaseConfig(f"{url};shutdown=true").check(spark)


def write_jdbc(df: DataFrame, database: DatabaseConfig, table: str) -> int:
    """Append rows in batches of consecutive keys and return the row count. The first column must be a unique key.

    Each batch is one task of a single job. It commits its own transaction, or rolls it back on failure.
    """
    ranked_df = add_running_totals(df, df.columns[:1], {"_rank": F.lit(1)})
    row_count = ranked_df.count()
    batch_id = F.expr(f"int((_rank - 1) div {database.batch_size})")
    batched_df = ranked_df.repartitionById(
        max(1, ceil(row_count / database.batch_size)), batch_id
    ).select(*df.columns)
    batched_df.write.options(batchsize=database.batch_size).jdbc(
        database.url, table, "append", dict(database.properties)
    )
    return row_count


class DatabaseTable(InsertOnlyTable):
    """An insert-only JDBC table, created with a primary key on the first write."""

    def __init__(
        self,
        spark: SparkSession,
        database: DatabaseConfig,
        name: str,
        schema: StructType,
    ) -> None:
        super().__init__(spark, schema)
        self.database = database
        self.name = name

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by key range."""
        min_key, max_key = (
            (self._extreme("MIN"), self._extreme("MAX"))
            if self._exists()
            else (None, None)
        )
        if min_key is None:
            return literal_table(self.spark, [], self.schema)
        partition_options = {
            "partitionColumn": self.key,
            "lowerBound": min_key,
            "upperBound": max_key,
        }
        reader = self.database.reader(self.spark).options(
            numPartitions=self.database.readers, **partition_options
        )
        return conform_to_schema(
            reader.option("dbtable", self.name).load(), self.schema
        )

    def append(self, df: DataFrame) -> int:
        """Append rows in batches. If the load fails, committed batches remain and uncommitted ones are rolled back."""
        self._create_if_missing()
        staged_df = materialize(conform_to_schema(df, self.schema), self.name)
        try:
            return write_jdbc(staged_df, self.database, self.name)
        except (Py4JJavaError, PySparkException):
            log.warning(
                "writing %s failed; sending the rows that are still missing", self.name
            )
            if not any(self._send_missing(staged_df) for _ in range(_MAX_RETRIES)):
                raise
            return staged_df.count()

    def _send_missing(self, df: DataFrame) -> bool:
        """Insert the rows still missing after a failed load and return whether the write succeeded.

        If an executor is lost just after committing, Spark's own task retry violates the primary key.
        """
        try:
            write_jdbc(
                materialize(filter_new_rows(df, self.read(), self.key), self.name),
                self.database,
                self.name,
            )
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def totals(self, **sums: str) -> DataFrame:
        """Return the row count and sums, pushing the aggregation down to the database to avoid fetching rows."""
        if not self._exists():
            return super().totals(**sums)
        sum_exprs = (
            f'SUM(CAST("{column}" AS DECIMAL(28,2))) AS "{name}"'
            for name, column in sums.items()
        )
        select_list = ", ".join(['COUNT(*) AS "rows_stored"', *sum_exprs])
        return (
            self.database.reader(self.spark)
            .option("query", f"SELECT {select_list} FROM {self.name}")
            .load()
        )

    def _extreme(self, agg_func: str) -> int | None:
        """Return the minimum or maximum key. Querying each separately lets the database use an index lookup."""
        with self.database.connect(self.spark) as connection:
            result = connection.createStatement().executeQuery(
                f'SELECT {agg_func}("{self.key}") FROM {self.name}'
            )
            result.next()
            return result.getObject(1)

    def _exists(self) -> bool:
        """Look up the table in JDBC metadata, so a timeout or permission error is not mistaken for a missing table."""
        with self.database.connect(self.spark) as connection:
            metadata = connection.getMetaData()
            name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            name = name.lower() if metadata.storesLowerCaseIdentifiers() else name
            # getTables treats an underscore as a wildcard, so check the results for an exact match.
            tables = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            return any(
                tables.getString("TABLE_NAME") == name for _ in iter(tables.next, False)
            )

    def _create_if_missing(self) -> None:
        if not self._exists():
            with self.database.connect(self.spark) as connection:
                connection.createStatement().execute(
                    self.database.create_statement(self.name, self.schema)
                )
