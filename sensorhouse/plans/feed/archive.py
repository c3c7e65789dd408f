"""Archive fully processed deliveries from the landing folder so that loads do not rescan them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import holds
from sensorhouse.model import DELIVERY_COLUMNS, FEED, PRODUCT, READING_LOG, SENSOR
from sensorhouse.operators.bags import union_all
from sensorhouse.operators.codes import NameEncoder
from sensorhouse.operators.dimensions import with_dimension_names
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.plans.loading.screens import long_names
from sensorhouse.sources.staging import resolve_output_folder, stage
from sensorhouse.sources.tables import (
    ParquetTable,
    collect_distinct_days,
    read_table,
    unsorted_writes,
)

LANDING = replace(FEED, day_column="landed_at")
ARCHIVE = LANDING.named("sensor_feed_archive")

_READING_KEY = ["sensor_serial", "product_name", "create_at", "product_expire"]


def count_rows_by_delivery(
    feed_df: DataFrame, stored_df: DataFrame, encoder: NameEncoder
) -> DataFrame:
    """Count each delivery's rows by status: stored, rejected for an overlong name, or pending.

    The names in ``stored_df`` must already be encoded with ``encoder``.
    """
    is_rejected = F.col("is_refused")
    validated_df = encoder.encode(
        feed_df.withColumn("is_refused", long_names().isNotNull())
    )
    flagged_df = skew_aware_join(
        validated_df,
        stored_df.withColumn("is_stored", F.lit(True)),
        _READING_KEY,
        match_nulls=True,
    )
    return flagged_df.groupBy(*DELIVERY_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_rejected & holds(F.col("is_stored"))).alias("n_stored"),
        F.count_if(is_rejected).alias("n_refused"),
        F.count_if(~is_rejected & F.isnull("is_stored")).alias("n_pending"),
    )


def archive_deliveries(
    landing: ParquetTable, archive: ParquetTable, counts_df: DataFrame
) -> None:
    """Move entire deliveries with no pending rows to the archive, rewriting only their landing day partitions.

    The archive is written first and already archived deliveries are skipped, so a failure between
    the two writes loses no data and reruns are idempotent.
    """
    deliveries_df = landing.read().select(*DELIVERY_COLUMNS).distinct()
    completed_df = stage(
        deliveries_df.join(
            counts_df.filter("n_pending = 0"), list(DELIVERY_COLUMNS), "left_semi"
        )
    )
    if days := collect_distinct_days(completed_df, "landed_at"):
        archived_df = archive.read(days).select(*DELIVERY_COLUMNS).distinct()
        to_archive_df = stage(
            completed_df.join(archived_df, list(DELIVERY_COLUMNS), "left_anti")
        )
        archive.append(
            skew_aware_join(
                landing.read(days), to_archive_df, DELIVERY_COLUMNS, "left_semi"
            )
        )
        landing.replace(
            skew_aware_join(
                landing.read(days), completed_df, DELIVERY_COLUMNS, "left_anti"
            ),
            days,
        )


def feed_archive_loaded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the deliveries whose readings are all stored or rejected, working on a copy of the landing folder.

    The feed is compared once, against only the fact partitions for the days it covers.
    Returns each delivery with its resulting location (``place``) and its row counts by status.
    """
    out_dir = resolve_output_folder(spark, "feed_archive_loaded", out_dir)
    landing, archive = (
        ParquetTable(spark, out_dir, table, in_order=True)
        for table in (LANDING, ARCHIVE)
    )
    with unsorted_writes(spark):
        landing.start_as_copy(data_dir)
    feed_df, product_df, sensor_df = (
        read_table(spark, data_dir, table) for table in (FEED, PRODUCT, SENSOR)
    )
    encoder = NameEncoder(
        feed_df, product_df, sensor_df, columns=("sensor_serial", "product_name")
    )
    facts_df = read_table(
        spark, data_dir, READING_LOG, collect_distinct_days(feed_df, "create_at")
    )
    stored_df = (
        with_dimension_names(
            facts_df, encoder.encode(product_df), encoder.encode(sensor_df)
        )
        .select(*_READING_KEY)
        .distinct()
    )
    counts_df = stage(count_rows_by_delivery(feed_df, stage(stored_df), encoder))
    with unsorted_writes(spark):
        archive_deliveries(landing, archive, counts_df)
    tables_by_location = {"landing": landing, "archive": archive}
    combined_df = union_all(
        table.read().withColumn("place", F.lit(location))
        for location, table in tables_by_location.items()
    )
    location_counts_df = combined_df.groupBy(*DELIVERY_COLUMNS, "place").agg(
        F.count("*").alias("n_rows")
    )
    return location_counts_df.join(
        counts_df.drop("n_rows"), list(DELIVERY_COLUMNS), "left"
    )
