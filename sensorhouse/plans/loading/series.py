"""Recurring incremental loads of a folder as new files land."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from sensorhouse.functions.times import week_of
from sensorhouse.model import (
    DELIVERY_COLUMNS,
    DEPARTMENT,
    DIMENSIONS,
    FEED,
    LONG,
    PRODUCT,
    READING_LOG,
    SENSOR,
    TEXT,
    TIME,
    Table,
    build_schema,
)
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.plans.loading.facts import FactRule
from sensorhouse.plans.loading.loader import LoadReport, load_feed
from sensorhouse.sources.staging import (
    resolve_output_folder,
    short_lived_stages,
    stage,
    stage_with_metrics,
)
from sensorhouse.sources.tables import read_table, create_small_df, unsorted_writes
from sensorhouse.sources.warehouse import ParquetWarehouse, Warehouse

LOADED_DELIVERIES = Table(
    "loaded_deliveries", build_schema(file_name=TEXT, landed_at=TIME, n_rows=LONG)
)
RUN_HISTORY = Table(
    "run_history",
    build_schema(
        week_start=DateType(),
        rows_read=LONG,
        rows_set_aside=LONG,
        new_departments=LONG,
        new_products=LONG,
        new_sensors=LONG,
        facts_added=LONG,
        facts_total=LONG,
    ),
)


def load_new_deliveries(feed: DataFrame, warehouse: Warehouse) -> LoadReport | None:
    """Incrementally load deliveries not yet recorded as loaded, or return ``None`` if there are none.

    The journal is written last. If a run fails before that, the next run retries its deliveries and
    skips the facts that were already loaded.
    """
    journal = warehouse.journal(LOADED_DELIVERIES)
    loaded = journal.read().select(*DELIVERY_COLUMNS, F.lit(True).alias("is_done"))
    is_loaded = F.col("is_done").isNotNull()
    with short_lived_stages():
        deliveries, counts = stage_with_metrics(
            feed.groupBy(*DELIVERY_COLUMNS)
            .agg(F.count("*").alias("n_rows"))
            .join(loaded, list(DELIVERY_COLUMNS), "left"),
            done=F.count_if(is_loaded),
            pending=F.count_if(~is_loaded),
        )
        if not counts["pending"]:
            return None
        pending = deliveries.filter(~is_loaded)
        if counts["done"]:
            feed = skew_aware_join(
                feed, pending.select(*DELIVERY_COLUMNS), DELIVERY_COLUMNS, "left_semi"
            )
        report = load_feed(feed, warehouse, FactRule.INCREMENTAL)
        journal.append(pending)
    return report


def warehouse_load_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Populate a new warehouse with one incremental load per calendar week in which files landed.

    Returns the run history: the rows each run read, rejected and inserted, and the total fact count after it.
    """
    out_dir = resolve_output_folder(spark, "warehouse_load_series", out_dir)
    warehouse = ParquetWarehouse(spark, out_dir, (*DIMENSIONS, READING_LOG))
    history = warehouse.journal(RUN_HISTORY)
    with short_lived_stages():
        # Partition by week once, so that each run scans only its own rows.
        with unsorted_writes(spark):
            feed = stage(
                read_table(spark, data_dir, FEED).withColumn(
                    "week", week_of("landed_at")
                ),
                "week",
            )
        for (week,) in sorted(feed.select("week").distinct().collect()):
            report = load_new_deliveries(
                feed.filter(F.col("week") == week).drop("week"), warehouse
            )
            if report:
                history.append(_build_history_entry(week, report, warehouse))
    return history.read()


def _build_history_entry(
    week: date, report: LoadReport, warehouse: Warehouse
) -> DataFrame:
    added_counts = [
        report.added[table.name] for table in (DEPARTMENT, PRODUCT, SENSOR, READING_LOG)
    ]
    entry = (
        week,
        report.rows_read,
        report.rows_set_aside,
        *added_counts,
        warehouse.read(READING_LOG).count(),
    )
    return create_small_df(warehouse.spark, RUN_HISTORY.schema, [entry])
