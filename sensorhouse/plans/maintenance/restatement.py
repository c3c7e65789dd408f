"""Restate the stored facts for a date range to match the latest file deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import zero_if_null, all_not_null
from sensorhouse.functions.times import DAY, day_of, moment
from sensorhouse.model import (
    DELIVERY_COLUMNS,
    DIMENSIONS,
    FEED,
    PERIOD_END,
    PERIOD_START,
    PRODUCT,
    READING_LOG,
    SENSOR,
)
from sensorhouse.operators.bags import count_rows_per_side, repeat_rows
from sensorhouse.operators.codes import NameEncoder
from sensorhouse.operators.dimensions import with_dimension_names
from sensorhouse.operators.gathering import gather_by_sensor
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.operators.running import ID_BLOCKS, with_preceding_aggregates
from sensorhouse.plans.loading.facts import as_facts
from sensorhouse.plans.loading.loader import load_names
from sensorhouse.plans.maintenance.retention import move_to_archive
from sensorhouse.sources.staging import resolve_output_folder, short_lived_stages, stage
from sensorhouse.sources.tables import read_table, small_splits
from sensorhouse.sources.warehouse import ParquetWarehouse

_READING_KEY = ["sensor_serial", "product_name", "create_at", "product_expire"]


def restate_period(
    feed: DataFrame, warehouse: ParquetWarehouse, first_day: date, last_day: date
) -> None:
    """Reconcile the facts in an inclusive date range with the latest delivery of each file.

    Rows with an over-long name are rejected, and new names are inserted first. Surplus copies of a
    reading are archived, highest id first, and missing copies are appended. Only day partitions
    with deleted facts are rewritten, and an interrupted run is safe to retry. Readings are compared
    on their encoded names.
    """
    days = {
        (first_day + offset * DAY).isoformat()
        for offset in range((last_day - first_day).days + 1)
    }
    in_period = day_of("create_at").between(
        day_of(moment(first_day)), day_of(moment(last_day))
    )
    n_source = F.col("n_left")
    n_stored = F.col("n_right")
    with short_lived_stages(), small_splits(warehouse.spark):
        source, name_stats = load_names(
            _filter_latest_deliveries(feed).filter(in_period), warehouse
        )
        dimensions = [
            warehouse.read(table, table.id_column, table.name_column)
            for table in (PRODUCT, SENSOR)
        ]
        encoder = NameEncoder(
            *dimensions, name_stats.name_counts(PRODUCT), name_stats.name_counts(SENSOR)
        )
        stored = with_dimension_names(
            warehouse.read_days(READING_LOG, days),
            *(stage(encoder.encode(df)) for df in dimensions)
        )
        sides = (
            df.withColumn("day", day_of("create_at"))
            for df in (encoder.encode(source), stored)
        )
        counts = count_rows_per_side(*sides, [*_READING_KEY, "day"], gather_by_sensor)
        mismatches = stage(counts.filter(n_source != n_stored).drop("day"))

        # Stage the few readings with surplus copies separately so Spark sees they are small enough to broadcast.
        surplus = stage(mismatches.filter(n_stored > n_source))
        stored_copies = stage(
            skew_aware_join(stored, surplus, _READING_KEY, "inner", match_nulls=True)
        )
        rank_aggs = {"n_lower": (F.sum, F.lit(1))}
        ranked = with_preceding_aggregates(
            stored_copies,
            _READING_KEY,
            "log_id",
            rank_aggs,
            ID_BLOCKS,
            mostly_small=True,
        )
        move_to_archive(
            warehouse,
            READING_LOG,
            stage(ranked.filter(zero_if_null("n_lower") >= n_source)),
        )
        missing = repeat_rows(mismatches, _READING_KEY, n_source - n_stored)
        warehouse.append(READING_LOG, as_facts(missing, warehouse, name_stats, encoder))


def warehouse_restate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = PERIOD_START.date(),
    last_day: date = PERIOD_END.date(),
) -> DataFrame:
    """Backfill a period in a copy of the warehouse: insert missing readings, remove duplicate and retracted ones.

    Returns all resulting facts with their dimension names. ``stored_id`` is null for facts inserted by this run.
    """
    out_dir = resolve_output_folder(spark, "warehouse_restate", out_dir)
    warehouse = ParquetWarehouse.copy_of(
        spark, data_dir, out_dir, (*DIMENSIONS, READING_LOG)
    )
    stored_id = F.when(
        F.col("log_id") <= warehouse.last_id(READING_LOG), F.col("log_id")
    )
    restate_period(read_table(spark, data_dir, FEED), warehouse, first_day, last_day)
    facts = with_dimension_names(
        *(warehouse.read(table) for table in (READING_LOG, PRODUCT, SENSOR))
    )
    return facts.select("log_id", stored_id.alias("stored_id"), *_READING_KEY)


def _filter_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Keep each file's latest delivery. Few deliveries are outdated, so the anti join rarely shuffles the feed."""
    delivered = feed.filter(all_not_null(*DELIVERY_COLUMNS))
    deliveries = stage(delivered.select(*DELIVERY_COLUMNS).distinct())
    latest = deliveries.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    outdated = stage(deliveries.join(latest, list(DELIVERY_COLUMNS), "left_anti"))
    return skew_aware_join(delivered, outdated, DELIVERY_COLUMNS, "left_anti")
