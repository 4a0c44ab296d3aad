"""Extract from and append to a relational database over JDBC."""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.workspace import is_local, materialize

# Spark config key that supplies the JDBC URL to jobs that take no connection argument.
JDBC_URL_KEY = "spark.millrace.jdbc.url"

# Distinguishes duplicates written by a task retry from separate rows with identical values.
ROW_ID = "ROW_ID"


@dataclass(frozen=True)
class Database:
    """Caller-supplied JDBC settings. The URL and credentials are never persisted or printed."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def extract(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, or a subquery written as ``(SELECT ...) alias``.

        Filters and projections are pushed down to the database. To read ranges in parallel, set
        ``split_by`` to a numeric or date partition column, in the database's identifier syntax.
        """
        reader = spark.read.format("jdbc").options(url=self.url, fetchsize=10_000)
        reader = reader.options(**self.properties)
        if split_by:
            bounds_query = f"(SELECT min({split_by}) AS low, max({split_by}) AS high FROM {table}) span"
            lower_bound, upper_bound = (
                reader.option("dbtable", bounds_query).load().first()
            )
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by, numPartitions=self.connections
                )
                reader = reader.options(
                    lowerBound=str(lower_bound), upperBound=str(upper_bound)
                )
        return reader.option("dbtable", table).load()

    def append(
        self,
        df: DataFrame,
        table: str,
        column_types: str | None = None,
        load_id: str | None = None,
    ) -> bool:
        """Atomically append ``df`` to an existing table with the same columns.

        A task can commit its rows and still be retried if its executor is lost. Tasks therefore
        write rows with unique IDs to a per-call staging table, and a single statement deduplicates
        them into the target. ``column_types`` overrides Spark's default types for the staging table.

        If given, ``load_id`` is recorded in the ledger table (see :func:`get_ledger_table_name`) in
        the same transaction as the rows. If it is already recorded, even by a concurrent run,
        nothing is appended and the method returns False.
        """
        spark = df.sparkSession
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        if load_id is not None:
            self._create_ledger(spark, table)
        if self.has_load(spark, table, load_id):
            return False
        columns = ", ".join(self.quoted(spark, column) for column in df.columns)
        staged = with_row_ids(df)
        self.create(staged, staging_table, column_types)
        try:
            self.insert(staged, staging_table)
            with self._transaction(spark) as run_sql:
                if load_id is not None:
                    run_sql(
                        f"INSERT INTO {get_ledger_table_name(table)} VALUES (?)",
                        _hash_load_id(load_id),
                    )
                run_sql(
                    f"INSERT INTO {table} SELECT {columns} FROM (SELECT DISTINCT * FROM {staging_table}) s"
                )
        except Py4JJavaError:
            if not self.has_load(spark, table, load_id):
                raise
            return False
        finally:
            self.execute(spark, f"DROP TABLE {staging_table}")
        return True

    def has_load(self, spark: SparkSession, table: str, load_id: str | None) -> bool:
        """Return whether a load with this ID has already been appended to ``table``."""
        if load_id is None or not self.has_table(spark, get_ledger_table_name(table)):
            return False
        with self._transaction(spark) as run_sql:
            result_set = run_sql(
                f"SELECT 1 FROM {get_ledger_table_name(table)} WHERE DIGEST = ?",
                _hash_load_id(load_id),
            )
            return result_set.next()

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether ``table`` is readable. Raises if the database is unreachable."""
        with self._connect(spark) as connection:
            try:
                return connection.createStatement().execute(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False

    def create(
        self, df: DataFrame, table: str, column_types: str | None = None
    ) -> None:
        """Create an empty table with the schema of ``df``. Raises if the table already exists."""
        type_options = {"createTableColumnTypes": column_types} if column_types else {}
        df.limit(0).write.jdbc(
            self.url, table, "errorifexists", {**self.properties, **type_options}
        )

    def insert(self, df: DataFrame, table: str) -> None:
        """Insert rows from the executors with at-least-once semantics."""
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote the name of a Spark-created column using this database's JDBC dialect."""
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        return dialect.quoteIdentifier(column)

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a statement that returns no rows, in its own transaction."""
        with self._transaction(spark) as run_sql:
            run_sql(statement)

    def _create_ledger(self, spark: SparkSession, table: str) -> None:
        ledger_table = get_ledger_table_name(table)
        try:
            self.execute(
                spark,
                f"CREATE TABLE {ledger_table} (DIGEST CHAR(64) NOT NULL PRIMARY KEY)",
            )
        except Py4JJavaError:
            if not self.has_table(spark, ledger_table):
                raise

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Callable]:
        """Open a transaction and yield a function that executes SQL within it.

        The function binds string parameters to ``?`` placeholders and returns any result set.
        """

        def run_sql(statement: str, *params: str):
            prepared = connection.prepareStatement(statement)
            for index, param in enumerate(params, 1):
                prepared.setString(index, param)
            return prepared.getResultSet() if prepared.execute() else None

        with self._connect(spark) as connection:
            connection.setAutoCommit(False)
            try:
                yield run_sql
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            yield connection
        finally:
            connection.close()


def get_ledger_table_name(table: str) -> str:
    """Return the name of the ledger table that tracks the loads appended to ``table``."""
    return f"{table}_LOADS"


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a :data:`ROW_ID` column and materialize the result so IDs are stable across retries."""
    return materialize(df.withColumn(ROW_ID, F.monotonically_increasing_id()))


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.millrace.jdbc.url``.

    If unset, a local session falls back to a new in-memory database using Spark's bundled Derby.
    Derby is embedded in the Spark process, so other machines cannot reach it.
    """
    if url := spark.conf.get(JDBC_URL_KEY, None):
        return Database(url)
    if not is_local(spark):
        raise RuntimeError(
            f"set {JDBC_URL_KEY} to a database that all executors can reach"
        )
    java_system = spark._jvm.java.lang.System
    if java_system.getProperty("derby.stream.error.method") is None:
        java_system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def _hash_load_id(load_id: str) -> str:
    """Hash a load ID into a key that is unaffected by database length, case or padding rules."""
    return hashlib.sha256(load_id.encode()).hexdigest()
