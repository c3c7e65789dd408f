"""The warehouse interface for loads and its Parquet backend. See ``database`` for the database backend."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from threading import Lock
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import unpivot_columns
from sensorhouse.model import Table
from sensorhouse.operators.bags import union_all
from sensorhouse.session import run_in_parallel
from sensorhouse.sources.tables import ParquetTable


class Warehouse(ABC):
    """A set of tables with surrogate keys, plus a directory for their metadata and audit records.

    Only one process may write to a warehouse at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: Sequence[Table]):
        self.spark = spark
        self.folder = folder
        self.tables = tuple(tables)

    @abstractmethod
    def create(self) -> None:
        """Create any missing tables."""

    @abstractmethod
    def read(self, table: Table, *columns: str) -> DataFrame:
        """Read a snapshot of a table, optionally selecting only the given columns."""

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    @abstractmethod
    def read_days(
        self, table: Table, days: Collection[str], *columns: str
    ) -> DataFrame:
        """Read the committed rows for the given ``days``, which a load compares against its feed."""

    @abstractmethod
    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        order_by: Sequence[str] = (),
        label: str | None = None,
        stamps: Mapping[str, Column] | None = None,
    ) -> int:
        """Append ``df`` with new surrogate keys and return the row count. Empty input writes nothing.

        New ids exceed all previous ones, increase in ``order_by`` order and may have gaps. The write is skipped
        if its ``label`` is already committed. ``stamps`` maps columns to values that are constant for the write.
        """

    def journal(self, table: Table) -> ParquetTable:
        """Return an audit table without generated ids, for internal records such as quarantined rows."""
        return ParquetTable(self.spark, self.folder, table)


class ParquetWarehouse(Warehouse):
    """A Parquet-backed warehouse. Each table write is atomic, and fact tables are partitioned by day."""

    def __init__(self, spark: SparkSession, folder: str, tables: Sequence[Table]):
        super().__init__(spark, folder, tables)
        self._stored = {
            table.name: ParquetTable(spark, folder, table) for table in tables
        }
        self._last_ids_when_opened: dict[str, int] = {}
        self._found_last_ids: dict[str, int] = {}
        self._searching = Lock()

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, folder: str, tables: Sequence[Table]
    ) -> Self:
        """Create a warehouse in ``folder`` by copying the tables in ``data_dir``, leaving the source unchanged.

        Existing tables in ``folder`` are preserved, so a job can be rerun on its own output.
        """
        warehouse = cls(spark, folder, tables)
        run_in_parallel(
            spark,
            [
                partial(target.start_as_copy, data_dir)
                for target in warehouse._stored.values()
            ],
        )
        return warehouse

    def create(self) -> None:
        for parquet_table in self._stored.values():
            parquet_table.create()

    def read(self, table: Table, *columns: str) -> DataFrame:
        df = self._stored[table.name].read()
        return df.select(*columns) if columns else df

    def read_days(
        self, table: Table, days: Collection[str], *columns: str
    ) -> DataFrame:
        df = self._stored[table.name].read(days)
        return df.select(*columns) if columns else df

    def read_appended(self, table: Table) -> DataFrame:
        """Read the rows appended to a table since this warehouse was opened."""
        return self.read(table).filter(
            F.col(table.id_column) > F.lit(self._last_ids_when_opened.get(table.name))
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        order_by: Sequence[str] = (),
        label: str | None = None,
        stamps: Mapping[str, Column] | None = None,
    ) -> int:
        """Append ``df``. Facts are rebalanced by day to size the output files, assigned ids and written once.

        Without ``order_by``, dimension ids are assigned in name order, regardless of input partitioning.
        """
        target = self._stored[table.name]
        if order_by and table.day_column:
            raise ValueError(f"the ids of {table.name} follow its days")
        if label and target.has_written(label):
            target.finish_write()
            return 0
        df = df.withColumns(dict(stamps or {})).select(*table.value_columns)
        last_id = self.last_id(table)
        if order_by or table.name_column:
            df = df.orderBy(*order_by or [table.name_column])
        self._last_ids_when_opened.setdefault(table.name, last_id)
        return target.append(df, label, ids_after=last_id)

    def replace(
        self, table: Table, df: DataFrame, days: Collection[str] | None = None
    ) -> None:
        """Overwrite a table, or only the given ``days``, with ``df``, which must already contain ids."""
        self._stored[table.name].replace(df, days, last_id=self.last_id(table))

    def last_id(self, table: Table) -> int:
        """Return the highest id ever used, or 0. Each write records it, so a scan is rarely needed.

        This includes the ids of deleted rows and orphaned foreign keys. Reusing those would link
        orphaned child rows to an unrelated new parent.
        """
        recorded_id = self._stored[table.name].last_id()
        if recorded_id is not None:
            return recorded_id
        with self._searching:
            if table.name not in self._found_last_ids:
                self._found_last_ids = self._find_last_ids()
        return self._found_last_ids[table.name]

    def _find_last_ids(self) -> dict[str, int]:
        """Compute the highest id of every table that has none recorded, in a single Spark job."""
        untracked = [
            table for table in self.tables if self._stored[table.name].last_id() is None
        ]
        id_dfs = [
            self.read(source).select(unpivot_columns("name", "id", **columns))
            for source in self.tables
            if self._stored[source.name].exists()
            and (
                columns := {
                    table.name: table.id_column
                    for table in untracked
                    if table in (source, *source.parents)
                }
            )
        ]
        max_ids = (
            dict(union_all(id_dfs).groupBy("name").agg(F.max("id")).collect())
            if id_dfs
            else {}
        )
        return {table.name: max(max_ids.get(table.name) or 0, 0) for table in untracked}
