"""Feed file layout: timestamp unit normalization, compaction and daily partitioning."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from sensorhouse.functions.columns import zero_if_null, all_not_null
from sensorhouse.functions.times import day_of, moment
from sensorhouse.model import (
    FEED,
    FEED_NANOS,
    READING_COLUMNS,
    READING_SCHEMA,
    build_schema,
)
from sensorhouse.operators.bags import find_missing_rows, count_rows_per_side
from sensorhouse.operators.checksums import filter_by_buckets
from sensorhouse.operators.gathering import gather_by_sensor
from sensorhouse.sources.feed import to_microseconds, write_slices
from sensorhouse.sources.folders import Folder
from sensorhouse.sources.staging import resolve_output_folder, short_lived_stages, stage
from sensorhouse.sources.tables import (
    get_parquet_options,
    read_table,
    small_splits,
    unsorted_writes,
    write_result,
)

LAST_MERGE = datetime(2023, 1, 13)

_DAILY_SCHEMA = StructType([*READING_SCHEMA, *build_schema(day=DateType())])


def combine_with_archive(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Union the feed with the archive rows missing from it, tagging each row with its ``origin``.

    Only feed rows from days present in the archive are compared.
    """
    feed = feed.select(*READING_COLUMNS)
    archive = archive.select(*READING_COLUMNS)
    day = day_of("create_at")
    archive_only = find_missing_rows(
        archive,
        filter_by_buckets(
            feed, day, stage(archive.select(day.alias("bucket")).distinct())
        ),
    )
    return feed.withColumn("origin", F.lit("feed")).union(
        archive_only.withColumn("origin", F.lit("archive"))
    )


def feed_read_nanos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the legacy nanosecond files and the current feed as one microsecond feed, deduplicating their overlap."""
    archive = to_microseconds(read_table(spark, data_dir, FEED_NANOS))
    combined = combine_with_archive(read_table(spark, data_dir, FEED), archive)
    out_dir = resolve_output_folder(spark, "feed_read_nanos", out_dir)
    return write_result(combined, out_dir, "combined_feed")


def feed_write_slices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, length: str = "hour"
) -> DataFrame:
    """Overwrite the ``slices`` folder with the feed, split by minute, hour or day of reading time.

    Returns a summary of each slice, computed from the written files.
    """
    out_dir = resolve_output_folder(spark, "feed_write_slices", out_dir)
    written = write_slices(
        read_table(spark, data_dir, FEED), f"{out_dir}/slices", length
    )
    return written.groupBy("label").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("sensor_serial").alias("n_sensors"),
        F.min("create_at").alias("first_at"),
        F.max("create_at").alias("last_at"),
    )


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """Read the day-partitioned table maintained by :func:`merge_into_daily_partitions`."""
    return spark.read.schema(_DAILY_SCHEMA).parquet(Folder(spark, path).create().path)


def merge_into_daily_partitions(readings: DataFrame, path: str) -> None:
    """Insert new readings into a day-partitioned table, skipping duplicates.

    Only partitions for days in ``readings`` are read, and only those with new rows are overwritten.
    Rows with a null timestamp are skipped. Readings stay clustered by sensor from the comparison to the write.
    """
    spark = readings.sparkSession
    incoming = readings.filter(all_not_null("create_at")).select(
        *READING_COLUMNS, day_of("create_at").alias("day")
    )
    with short_lived_stages(), small_splits(spark), unsorted_writes(spark):
        target = read_days(spark, path)
        if target.isEmpty():
            rows_to_write = gather_by_sensor(incoming).distinct()
        else:
            existing = target.filter(
                F.col("day").isin(_distinct_day_literals(incoming))
            )
            counts = count_rows_per_side(
                incoming, existing, incoming.columns, gather_by_sensor
            )
            new_rows = stage(
                counts.filter(F.col("n_right") == 0).select(*incoming.columns)
            )
            rows_to_write = target.filter(
                F.col("day").isin(_distinct_day_literals(new_rows))
            ).union(new_rows)
        writer = rows_to_write.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.options(**get_parquet_options(rows_to_write)).parquet(
            path, mode="overwrite", partitionBy="day"
        )


def feed_merge_late_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_merge: datetime = LAST_MERGE,
) -> DataFrame:
    """Write readings that landed before ``last_merge`` to daily partitions, then merge in the later arrivals.

    Returns each day's row counts before and after, and whether its partition was created, rewritten or untouched.
    """
    path = (
        resolve_output_folder(spark, "feed_merge_late_days", out_dir) + "/feed_by_day"
    )
    feed = read_table(spark, data_dir, FEED)
    is_before_cutoff = F.col("landed_at") < moment(last_merge)

    merge_into_daily_partitions(feed.filter(is_before_cutoff), path)
    counts_before = stage(
        read_days(spark, path).groupBy("day").agg(F.count("*").alias("rows_before"))
    )
    merge_into_daily_partitions(feed.filter(~is_before_cutoff), path)
    counts_after = (
        read_days(spark, path).groupBy("day").agg(F.count("*").alias("rows_after"))
    )

    rows_before = zero_if_null("rows_before")
    action = (
        F.when(rows_before == 0, "created")
        .when(F.col("rows_after") > rows_before, "rewritten")
        .otherwise("untouched")
    )
    return counts_after.join(counts_before, "day", "left").select(
        "day", rows_before.alias("rows_before"), "rows_after", action.alias("action")
    )


def _distinct_day_literals(df: DataFrame) -> list:
    """Collect the distinct days as literals to enable partition pruning."""
    return [day for (day,) in df.select("day").distinct().collect()]
