"""Database client that transfers rows through Spark's JDBC source and runs statements over a direct connection."""

import random
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorhouse.model import LONG, MAX_NAME_LENGTH, TEXT, TIME

SETTINGS_PREFIX = "spark.sensorhouse.jdbc."
MAX_TRANSACTION_ATTEMPTS = 8

# Exceptions raised by a failed Spark job or JDBC call.
DATABASE_ERRORS = (Py4JJavaError, PySparkException)

SQL_TYPES = {LONG: "BIGINT", TEXT: f"VARCHAR({MAX_NAME_LENGTH})", TIME: "TIMESTAMP"}

_LIMIT_SETTINGS = {
    "numPartitions": "max_connections",
    "batchsize": "rows_per_batch",
    "slicesize": "rows_per_slice",
    "numCommits": "max_commits",
}

# SQLSTATE classes for a transaction rollback (lock conflict) and a connection failure.
_ROLLED_BACK, _DISCONNECTED = "40", "08"

# Runs a statement within a transaction and returns the number of affected rows.
Execute = Callable[[str], int]


class RefusedError(RuntimeError):
    """The database rejected a transaction and rolled it back, for example on a key constraint violation."""


@dataclass(frozen=True)
class Connection:
    """Database connection settings. ``properties`` takes Spark's JDBC options, such as user and password.

    Rows are written and fetched in batches of ``rows_per_batch``. Fact rows are committed in slices of
    about ``rows_per_slice``, with at most ``max_commits`` slices writing to the target table concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 20
    rows_per_batch: int = 10_000
    rows_per_slice: int = 500_000
    max_commits: int = 20

    def __post_init__(self) -> None:
        if any(getattr(self, name) < 1 for name in _LIMIT_SETTINGS.values()):
            raise ValueError("the limits of a connection must be 1 or more")

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Connection | None":
        """Build a connection from the ``spark.sensorhouse.jdbc.*`` settings, or return None if ``url`` is unset."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        limits = {
            name: int(settings.pop(key))
            for key, name in _LIMIT_SETTINGS.items()
            if key in settings
        }
        return cls(settings.pop("url"), settings, **limits)


def format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def text_literal(text: str | None) -> str:
    return "NULL" if text is None else "'" + text.replace("'", "''") + "'"


def column_definitions(
    schema: StructType, constraints: Mapping[str, str] | None = None
) -> list[str]:
    return [
        f'"{column.name}" {SQL_TYPES[column.dataType]} {(constraints or {}).get(column.name, "")}'
        for column in schema
    ]


class DatabaseClient:
    """Thread-safe client for one database, bound to a Spark session."""

    def __init__(self, spark: SparkSession, connection: Connection):
        self.spark = spark
        self.connection = connection
        self._options = {
            "preferTimestampNTZ": "true",
            **connection.properties,
            "url": connection.url,
        }

    def check(self) -> None:
        """Fail fast if the database is unreachable. This also loads the JDBC driver."""
        try:
            self.spark.read.format("jdbc").options(
                **self._options, dbtable="(VALUES (1)) AS alive (one)"
            ).load()
        except DATABASE_ERRORS as error:
            raise ConnectionError(
                "the database cannot be reached with the given settings"
            ) from error

    def select(self, table: str, predicates: Sequence[str]) -> DataFrame:
        """Read a table with one partition and connection for each of the disjoint ``predicates``."""
        options = {**self._options, "fetchsize": str(self.connection.rows_per_batch)}
        return self.spark.read.jdbc(
            self.connection.url,
            f'"{table}"',
            predicates=list(predicates),
            properties=options,
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to a table. Tasks commit independently, so one retried after its commit inserts duplicates."""
        limits = {
            "numPartitions": self.connection.max_connections,
            "batchsize": self.connection.rows_per_batch,
        }
        df.write.format("jdbc").options(
            **self._options | limits, dbtable=f'"{table}"'
        ).save(mode="append")

    def numbers(self, query: str) -> list[tuple[int | None, ...]]:
        """Run a query and return all rows. Intended for small result sets with integer columns."""
        with self._session() as conn:
            result_set = conn.createStatement().executeQuery(query)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            rows = []
            while result_set.next():
                rows.append(tuple(map(result_set.getObject, column_indexes)))
        return rows

    def number(self, query: str) -> int | None:
        rows = self.numbers(query)
        return rows[0][0] if rows else None

    def create_table(self, name: str, definitions: Sequence[str]) -> None:
        """Create a table if it does not exist."""
        with self._session() as conn:
            if (
                not conn.getMetaData()
                .getTables(None, conn.getSchema(), name, None)
                .next()
            ):
                conn.createStatement().execute(
                    f'CREATE TABLE "{name}" ({", ".join(definitions)})'
                )

    def create_index(self, table: str, column: str) -> None:
        """Create an index on ``column`` unless it is the leading column of an existing index."""
        with self._session() as conn:
            with closing(
                conn.getMetaData().getIndexInfo(
                    None, conn.getSchema(), table, False, True
                )
            ) as index_info:
                while index_info.next():
                    if (
                        index_info.getString("COLUMN_NAME"),
                        index_info.getInt("ORDINAL_POSITION"),
                    ) == (column, 1):
                        return
            conn.createStatement().execute(
                f'CREATE INDEX "{table}_{column}_idx" ON "{table}" ("{column}")'
            )

    def execute(self, *statements: str) -> None:
        """Run ``statements`` in one transaction."""
        self.transact(lambda execute: list(map(execute, statements)))

    def transact(self, callback: Callable[[Execute], object]) -> None:
        """Run ``callback`` in a transaction, rolling back if it raises. Lock conflicts are retried with backoff.

        After a ``ConnectionError`` it is unknown whether the commit succeeded.
        """
        for attempt in range(1, MAX_TRANSACTION_ATTEMPTS + 1):
            try:
                return self._commit(callback)
            except Py4JJavaError as error:
                cause = error.java_exception
                if not is_instance_of(
                    self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
                ):
                    raise
                sqlstate_class = (cause.getSQLState() or "")[:2]
                if (
                    sqlstate_class != _ROLLED_BACK
                    or attempt == MAX_TRANSACTION_ATTEMPTS
                ):
                    raise (
                        ConnectionError
                        if sqlstate_class == _DISCONNECTED
                        else RefusedError
                    )(cause.getMessage()) from error
            time.sleep(random.uniform(0, 0.05 * 2**attempt))

    def keeps_wall_clock(self) -> bool:
        """Return whether timestamps are guaranteed to be stored unshifted; Spark may apply the JVM time zone."""
        zone = self.spark._jvm.java.time.ZoneId.systemDefault().normalized().getId()
        return zone == "Z" or self.connection.url.startswith("jdbc:postgresql:")

    def _commit(self, callback: Callable[[Execute], object]) -> None:
        with self._session() as conn:
            conn.setAutoCommit(False)
            try:
                callback(
                    lambda statement: conn.createStatement().executeLargeUpdate(
                        statement
                    )
                )
                conn.commit()
            finally:
                with suppress(Py4JJavaError):
                    conn.rollback()

    @contextmanager
    def _session(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.connection.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.connection.url, properties)
        ) as conn:
            yield conn
