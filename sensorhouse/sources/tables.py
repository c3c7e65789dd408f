"""Read and write Parquet tables.

A data directory stores each table as ``<name>.parquet``, or as a :class:`ParquetTable` in ``<name>``.
Both are plain Parquet, and both are read with the declared schema.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import AbstractContextManager
from functools import partial
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType

from sensorhouse.functions.columns import holds
from sensorhouse.functions.times import day_of
from sensorhouse.model import NAME_COLUMNS, Table
from sensorhouse.session import run_in_parallel, get_setting_bytes, temporary_settings
from sensorhouse.sources.folders import Folder, TemporaryFolder

# Days are identified by their partition value: an ISO date, or this value for rows with a null timestamp.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Parquet's default dictionary page fills up after 15,000 serials, forcing a fallback to plain encoding.
_NAME_ENCODING_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(16 * 2**20),
    "parquet.block.size": str(16 * 2**20),
}

_MAX_OPEN_FILES = 12

# A reading takes about 6 bytes in Parquet and 200 in memory, so Spark's default 128 MB split expands to 4 GB.
SPLIT_BYTES = 4 * 2**20


def collect_distinct_days(rows: DataFrame, time_column: str) -> set[str]:
    """Collect the distinct days in ``rows``. The result is small, with at most one entry per calendar day."""
    days_df = rows.select(day_of(time_column).alias("day")).distinct()
    return {
        day or NULL_DAY_PARTITION
        for (day,) in days_df.select(F.col("day").cast("string")).collect()
    }


def is_in_days(time_column: str, days: Collection[str]) -> Column:
    day = day_of(time_column)
    dates = [
        F.lit(value).cast("date")
        for value in sorted(days)
        if value != NULL_DAY_PARTITION
    ]
    return holds(day.isin(dates)) | (day.isNull() & F.lit(NULL_DAY_PARTITION in days))


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    days: Collection[str] | None = None,
) -> DataFrame:
    """Read a table from ``data_dir``, optionally filtered to the given ``days``."""
    parquet_dir = Folder(spark, f"{data_dir}/{table.name}.parquet")
    if parquet_dir.exists():
        df = (
            spark.read.schema(table.schema)
            .parquet(parquet_dir.path)
            .select(*table.columns)
        )
        return df if days is None else df.where(is_in_days(table.day_column, days))
    parquet_table = ParquetTable(spark, data_dir, table)
    if not parquet_table.exists():
        raise FileNotFoundError(f"{data_dir} has no table {table.name}")
    return parquet_table.read(days)


def write_result(
    rows: DataFrame, out_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table ``name`` in ``out_dir`` with ``rows`` and read it back.

    The previous result remains available until the new one is fully written.
    """
    table = ParquetTable(
        rows.sparkSession, out_dir, Table(name, rows.schema), partition_by
    )
    table.replace(rows)
    return table.read()


def read_result(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a job's output table as plain Parquet, as an external tool would."""
    return spark.read.parquet(f"{out_dir}/{name}")


def export_folder(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write plain Parquet for external tools using Spark's overwrite mode, and read it back."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_parquet_options(rows: DataFrame) -> dict[str, str]:
    """Return Parquet options that encode name columns compactly, if ``rows`` has any."""
    return {} if set(NAME_COLUMNS).isdisjoint(rows.columns) else _NAME_ENCODING_OPTIONS


def create_writer(rows: DataFrame, rows_per_file: int | None = None) -> DataFrameWriter:
    """Create a writer that limits files to ``rows_per_file`` rows, defaulting to the session setting."""
    writer = rows.write.options(**get_parquet_options(rows))
    return (
        writer.option("maxRecordsPerFile", rows_per_file) if rows_per_file else writer
    )


def unsorted_writes(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable concurrent output writers to avoid an external sort in partitioned writes.

    A task that exceeds the open file limit falls back to sorting its remaining rows.
    """
    return temporary_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    )


def small_splits(spark: SparkSession) -> AbstractContextManager:
    """Temporarily reduce the input split size so that tasks can sort or aggregate in memory.

    The file open cost is scaled proportionally, so each task still reads the same number of small files.
    """
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    baseline = max(get_setting_bytes(spark, keys[0]), SPLIT_BYTES)
    return temporary_settings(
        spark,
        {
            key: str(get_setting_bytes(spark, key) * SPLIT_BYTES // baseline)
            for key in keys
        },
    )


def create_small_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a report, without requiring a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in table.schema
        )
    )


class CommitMarker(NamedTuple):
    """A table's commit metadata: the highest id it has used and any pending write.

    The pending write is fully staged in the directory ``draft``. It overwrites the day partitions
    in ``replaced``, or the whole table if that is ``None``.
    """

    last_id: int | None = None
    draft: str | None = None
    replaced: Sequence[str] | None = None
    label: str | None = None


class ParquetTable:
    """A Parquet table with atomic writes, partitioned by ``day`` if it has a ``day_column``.

    Spark prunes and overwrites partitions, but cannot update several atomically. Each write is therefore
    staged first, and is committed once the :class:`CommitMarker` points to its staging directory. If it
    is interrupted after the commit, readers use the staged data and the next write finalizes it.

    Only one process may write at a time, and never to a non-empty directory without a commit marker.
    A DataFrame becomes invalid once the partitions it reads are overwritten.

    Set ``in_order`` when the input is roughly ordered by day to write it without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        partition_by: str | None = None,
        in_order: bool = False,
    ):
        self.spark = spark
        self.table = table
        self._in_order = in_order
        self._partition = "day" if table.day_column else partition_by
        self._folder = Folder(spark, f"{root}/{table.name}")
        self._notes = Folder(spark, f"{root}/_notes/{table.name}")

    def exists(self) -> bool:
        return self._folder.exists() or self._notes.holds("marker")

    def create(self) -> None:
        """Create an empty table if none exists, and finalize any pending write from a previous run."""
        self._folder.create()
        self.finish_write()

    def start_as_copy(self, data_dir: str) -> None:
        """Initialize the table with a copy from ``data_dir``, unless it already exists."""
        if self.exists():
            self.finish_write()
        else:
            self.append(read_table(self.spark, data_dir, self.table))

    def has_written(self, label: str) -> bool:
        """Return whether a write with this ``label`` has been committed."""
        return (
            self._notes.holds(_label_marker_path(label))
            or self._marker().label == label
        )

    def last_id(self) -> int | None:
        """Return the highest id ever used, or ``None`` if no write has supplied ``ids_after`` or ``last_id``."""
        return self._marker().last_id

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally filtered to ``days``. Later appends are not visible in it."""
        marker = self._marker()
        df = self._scan(
            self._notes.child(marker.draft) if marker.draft else self._folder
        )
        if marker.draft and marker.replaced is not None:
            base_df = self._scan(self._folder)
            df = df.unionByName(
                base_df.where(~is_in_days("day", marker.replaced))
                if marker.replaced
                else base_df
            )
        return (df if days is None else df.where(is_in_days("day", days))).select(
            *self.table.columns
        )

    def append(
        self, rows: DataFrame, label: str | None = None, ids_after: int | None = None
    ) -> int:
        """Append ``rows`` and return the row count. Empty input leaves the table unchanged.

        If ``ids_after`` is set, each write task assigns ids from its own range above that value.
        """
        if ids_after is None:
            return self._write(self._by_day(rows), [], label, None)
        prepared_df = self._by_day(rows.withColumn(self.table.id_column, F.lit(None)))
        with_ids_df = prepared_df.withColumn(
            self.table.id_column, F.monotonically_increasing_id() + ids_after + 1
        )
        return self._write(with_ids_df, [], label, ids_after)

    def replace(
        self,
        rows: DataFrame,
        days: Collection[str] | None = None,
        *,
        label: str | None = None,
        last_id: int | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        rows_per_file: int | None = None,
    ) -> None:
        """Overwrite the table, or only the given ``days``, with ``rows``, which may be derived from this table.

        ``last_id`` is the highest id used so far. ``arrange`` distributes the rows across write tasks after
        the ``day`` column is added. ``rows_per_file`` limits the number of rows in each output file.
        """
        replaced_days = (
            [] if not self.exists() else None if days is None else sorted(days)
        )
        self._write(
            self._by_day(rows),
            replaced_days,
            label,
            last_id,
            arrange=arrange,
            rows_per_file=rows_per_file,
        )

    def finish_write(self, **write_options) -> None:
        """Finalize the pending write, if any, by publishing its staged data to the table directory."""
        marker = self._marker()
        if not marker.draft:
            return
        staging_dir = self._notes.child(marker.draft)
        if marker.replaced == []:
            staging_dir.move_content_to(self._folder.create())
        else:
            self._overwrite(staging_dir, marker.replaced, **write_options)
        if marker.label:
            self._notes.write_note(_label_marker_path(marker.label), "")
        self._mark(CommitMarker(marker.last_id))

    def _by_day(self, rows: DataFrame) -> DataFrame:
        """Rebalance by day, splitting only large days across tasks, so the file count scales with data size."""
        rows = conform_to_schema(rows, self.table)
        if not self.table.day_column:
            return rows
        with_day_df = rows.withColumn("day", day_of(self.table.day_column))
        return (
            with_day_df
            if self._in_order
            else with_day_df.hint("rebalance", "day").sortWithinPartitions("day")
        )

    def _write(
        self,
        rows: DataFrame,
        replaced_days: list[str] | None,
        label: str | None,
        last_id: int | None,
        **write_options,
    ) -> int:
        if not self._notes.holds("marker") and self._folder.names():
            raise FileExistsError(
                f"{self._folder.path} holds files that were not written as this table"
            )
        staging_name = f"draft-{uuid4().hex}"
        observation = Observation()
        staging_dir = TemporaryFolder(self.spark, self._notes.child(staging_name).path)
        max_id = F.max(self.table.id_column or F.lit(None).cast("long")).alias(
            "highest"
        )
        try:
            create_writer(
                rows.observe(observation, F.count("*").alias("count"), max_id)
            ).parquet(staging_dir.path, partitionBy=self._partition)
            if replaced_days and not {f"day={day}" for day in replaced_days} >= set(
                filter(_is_day_partition, staging_dir.names())
            ):
                raise ValueError(
                    "some rows fall outside the days that they are to replace"
                )
            # Finalize the previous write only now, since the input may read from its staging directory.
            self.finish_write()
        except BaseException:
            staging_dir.remove()
            raise
        metrics = observation.get
        if metrics["count"] or replaced_days != []:
            last_id = self.last_id() if last_id is None else last_id
            last_id = None if last_id is None else max(last_id, metrics["highest"] or 0)
            self._mark(CommitMarker(last_id, staging_name, replaced_days, label))
            self.finish_write(**write_options)
        else:
            self._folder.create()
        staging_dir.remove()
        return metrics["count"]

    def _overwrite(
        self,
        staging_dir: Folder,
        days: Sequence[str] | None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        rows_per_file: int | None = None,
    ) -> None:
        staged_df = self._scan(staging_dir)
        writer = create_writer(
            arrange(staged_df) if arrange else staged_df, rows_per_file
        )
        writer = writer.option(
            "partitionOverwriteMode", "static" if days is None else "dynamic"
        )
        writer.parquet(self._folder.path, mode="overwrite", partitionBy=self._partition)
        # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
        partitions = (f"day={day}" for day in days or ())
        stale_dirs = [
            self._folder.child(name)
            for name in partitions
            if not staging_dir.holds(name) and self._folder.holds(name)
        ]
        if stale_dirs:
            empty_df = create_small_df(self.spark, self.table.schema, []).drop("day")
            run_in_parallel(
                self.spark,
                [
                    partial(export_folder, empty_df, stale_dir.path)
                    for stale_dir in stale_dirs
                ],
            )

    def _scan(self, folder: Folder) -> DataFrame:
        schema = StructType([*self.table.schema])
        if self.table.day_column and "day" not in schema.names:
            schema.add("day", DateType())
        if not folder.exists():
            return create_small_df(self.spark, schema, [])
        return self.spark.read.schema(schema).parquet(folder.path)

    def _marker(self) -> CommitMarker:
        return CommitMarker(**json.loads(self._notes.read_note("marker") or "{}"))

    def _mark(self, marker: CommitMarker) -> None:
        self._notes.write_note("marker", json.dumps(marker._asdict()))


def _is_day_partition(name: str) -> bool:
    return name.startswith("day=")


def _label_marker_path(label: str) -> str:
    return f"labels/{quote(label, safe='')}"
