"""A timestamped load that fails on the first constraint violation instead of quarantining rows.

It emulates plain inserts into a database with constraints on top of a Parquet warehouse. A null name
never matches and is inserted again on every run, a name that exceeds the length limit only by trailing
spaces is truncated, and a serial under a second department violates the unique constraint. Tables
loaded before the failure are not rolled back.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.names import truncate_name, exceeds_name_limit
from sensorhouse.model import (
    DATALOG,
    DEPARTMENT,
    DIMENSIONS,
    FEED,
    PRODUCT,
    SENSOR,
    Table,
)
from sensorhouse.operators.constraints import find_unique_violations
from sensorhouse.operators.dimensions import with_dimension_id
from sensorhouse.plans.loading.dimensions import SENSOR_ORDER, unseen
from sensorhouse.plans.loading.facts import append_stamped, is_news_to_datalog
from sensorhouse.sources.staging import (
    resolve_output_folder,
    short_lived_stages,
    stage,
    stage_with_metrics,
)
from sensorhouse.sources.tables import read_table, create_small_df
from sensorhouse.sources.warehouse import ParquetWarehouse, Warehouse


class ConstraintError(ValueError):
    """Raised when new rows violate a table's ``length`` or ``unique`` constraint. None of them is written."""

    def __init__(self, table: Table, rule: str, n_values: int):
        super().__init__(
            f"{n_values} values break the {rule} rule of {table.name}.{table.name_column}"
        )
        self.table = table
        self.rule = rule
        self.n_values = n_values


def load_strictly(
    feed: DataFrame, warehouse: Warehouse, load_time: datetime | None = None
) -> dict[str, int]:
    """Load the feed and return the number of rows added per table, or raise :class:`ConstraintError`."""
    with short_lived_stages():
        return dict(_run_load_steps(feed, warehouse, load_time))


def warehouse_load_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a strict load on a copy of the warehouse and report the outcome for each table.

    Each table is ``loaded``, ``refused`` or ``not reached``. A ``refused`` row also gives the violated
    constraint and the number of values that violate it.
    """
    tables = (*DIMENSIONS, DATALOG)
    out_dir = resolve_output_folder(spark, "warehouse_load_strict", out_dir)
    warehouse = ParquetWarehouse.copy_of(spark, data_dir, out_dir, tables)
    outcomes = {table.name: ("not reached", 0, None, 0) for table in tables}
    with short_lived_stages():
        try:
            for name, n_added in _run_load_steps(
                read_table(spark, data_dir, FEED), warehouse, None
            ):
                outcomes[name] = ("loaded", n_added, None, 0)
        except ConstraintError as error:
            outcomes[error.table.name] = ("refused", 0, error.rule, error.n_values)
    schema = "table_name string, outcome string, rows_added bigint, broken_rule string, n_values bigint"
    return create_small_df(
        spark, schema, [(name, *outcome) for name, outcome in outcomes.items()]
    )


def _run_load_steps(
    feed: DataFrame, warehouse: Warehouse, load_time: datetime | None
) -> Iterator[tuple[str, int]]:
    feed_pairs = stage(feed.select("sensor_serial", "department_name").distinct())
    for table, source in ((DEPARTMENT, feed_pairs), (PRODUCT, feed)):
        new_rows = unseen(source.select(table.name_column).distinct(), warehouse, table)
        yield table.name, _validate_and_append(new_rows, warehouse, table)

    join_keys = ["sensor_serial", "department_id"]
    sensors = (
        with_dimension_id(feed_pairs, warehouse.read(DEPARTMENT), DEPARTMENT)
        .select(*join_keys)
        .distinct()
    )
    new_rows = sensors.join(warehouse.read(SENSOR, *join_keys), join_keys, "left_anti")
    yield SENSOR.name, _validate_and_append(
        new_rows, warehouse, SENSOR, order_by=SENSOR_ORDER
    )
    yield DATALOG.name, (
        append_stamped(feed, warehouse, load_time)
        if is_news_to_datalog(feed, warehouse)
        else 0
    )


def _validate_and_append(
    df: DataFrame, warehouse: Warehouse, table: Table, order_by: Sequence[str] = ()
) -> int:
    name_col = table.name_column
    df, metrics = stage_with_metrics(
        df, too_long=F.count_if(exceeds_name_limit(name_col))
    )
    if metrics["too_long"]:
        raise ConstraintError(table, "length", metrics["too_long"])
    df = df.withColumn(name_col, truncate_name(name_col))
    existing_names = warehouse.read(table, name_col).distinct()
    if n_duplicates := find_unique_violations(
        df.select(name_col).union(existing_names), name_col
    ).count():
        raise ConstraintError(table, "unique", n_duplicates)
    return warehouse.append(table, df, order_by=order_by)
