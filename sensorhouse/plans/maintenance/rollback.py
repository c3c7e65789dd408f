"""Roll back a timestamped load and all later loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import holds, all_not_null
from sensorhouse.functions.times import moment
from sensorhouse.model import DATALOG, DIMENSIONS, Table
from sensorhouse.operators.bags import union_all
from sensorhouse.sources.staging import (
    resolve_output_folder,
    short_lived_stages,
    stage,
    stage_with_count,
)
from sensorhouse.sources.tables import ParquetTable, collect_distinct_days
from sensorhouse.sources.warehouse import ParquetWarehouse

FAILED_LOAD_TIME = datetime(2023, 1, 3)


def roll_back(
    warehouse: ParquetWarehouse, archive_dir: str, cut_off: datetime
) -> dict[str, int]:
    """Move facts loaded at or after ``cut_off`` to an archive, along with the dimension rows this leaves unreferenced.

    A dimension row is removed if a removed row references it and no remaining row in any warehouse
    table does. Rows that were already unreferenced are kept, as are facts with a null load time.
    Returns the number of rows removed per table.

    All rows are archived before any are deleted, and children are deleted before parents, so referential
    integrity holds throughout. A retry also uses the archive to find parent rows pending deletion once
    the facts that referenced them are gone. Only day partitions and tables with deletions are rewritten.
    """
    warehouse.create()
    archives = {
        table.name: ParquetTable(warehouse.spark, archive_dir, table)
        for table in (*DIMENSIONS, DATALOG)
    }
    should_roll_back = holds(F.col("create_at") >= moment(cut_off))
    with short_lived_stages():
        remaining = {table.name: warehouse.read(table) for table in warehouse.tables}
        facts, n_facts = stage_with_count(
            remaining[DATALOG.name].filter(F.col("create_at") >= moment(cut_off))
        )
        to_remove = {DATALOG.name: facts}
        counts = {DATALOG.name: n_facts}
        remaining[DATALOG.name] = remaining[DATALOG.name].filter(~should_roll_back)
        for table in reversed(DIMENSIONS):
            name, key = table.name, table.id_column
            children = [
                child.name for child in warehouse.tables if table in child.parents
            ]
            candidate_ids = _get_referenced_ids(
                table,
                [
                    archives[name].read(),
                    *(to_remove[child] for child in children if child in to_remove),
                ],
            )
            unreferenced_ids = candidate_ids.join(
                _get_referenced_ids(table, [remaining[child] for child in children]),
                key,
                "left_anti",
            )
            to_remove[name], counts[name] = stage_with_count(
                remaining[name].join(unreferenced_ids, key, "left_semi")
            )
            remaining[name] = remaining[name].join(to_remove[name], key, "left_anti")

        affected_tables = [
            table for table in (*DIMENSIONS, DATALOG) if counts[table.name]
        ]
        days = {DATALOG.name: collect_distinct_days(facts, DATALOG.day_column)}
        for table in affected_tables:
            archived = archives[table.name].read(days.get(table.name))
            archives[table.name].append(
                to_remove[table.name].join(archived, table.id_column, "left_anti")
            )
        remaining[DATALOG.name] = warehouse.read_days(
            DATALOG, days[DATALOG.name]
        ).filter(~should_roll_back)
        for table in reversed(affected_tables):
            warehouse.replace(table, remaining[table.name], days.get(table.name))
    return counts


def warehouse_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: datetime = FAILED_LOAD_TIME,
) -> DataFrame:
    """Roll back loads at or after ``cut_off`` in a copy of the warehouse, preserving referential integrity.

    Returns the id of every row in the four tables, with ``place`` set to where it was read from: the
    warehouse, or the ``archive`` folder next to its tables.
    """
    out_dir = resolve_output_folder(spark, "warehouse_rollback", out_dir)
    warehouse = ParquetWarehouse.copy_of(
        spark, data_dir, out_dir, (*DIMENSIONS, DATALOG)
    )
    locations = {"warehouse": out_dir, "archive": f"{out_dir}/archive"}
    roll_back(warehouse, locations["archive"], cut_off)
    return union_all(
        ParquetTable(spark, folder, table)
        .read()
        .select(
            F.lit(table.name).alias("table_name"),
            F.col(table.id_column).alias("id"),
            F.lit(location).alias("place"),
        )
        for location, folder in locations.items()
        for table in warehouse.tables
    )


def _get_referenced_ids(table: Table, referencing_dfs: list[DataFrame]) -> DataFrame:
    """Return the distinct ``table`` ids in ``referencing_dfs``, staged so downstream joins never see a hot key."""
    return stage(
        union_all(df.select(table.id_column) for df in referencing_dfs)
        .filter(all_not_null(table.id_column))
        .distinct()
    )
