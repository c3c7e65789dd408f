"""Jobs for redelivered, late-arriving and missing feed files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import holds, all_not_null
from sensorhouse.functions.readings import is_plausible_time
from sensorhouse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    day_of,
    moment,
    to_ticks,
    format_file_timestamp,
    interval_to_units,
)
from sensorhouse.model import (
    DELIVERY_COLUMNS,
    FEED,
    PERIOD_END,
    PERIOD_START,
    READING_COLUMNS,
)
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.operators.running import with_preceding_aggregates
from sensorhouse.sources.staging import resolve_output_folder, stage
from sensorhouse.sources.tables import read_table, write_result

LAG_THRESHOLDS = {
    "n_out_of_order": timedelta(0),
    "n_over_10_minutes": 10 * MINUTE,
    "n_over_1_hour": HOUR,
    "n_over_1_day": DAY,
}


def summarize_files(feed_df: DataFrame) -> DataFrame:
    """Summarize each file's deliveries, with row counts for the latest delivery and for superseded ones."""
    latest_row_count = F.max_by("count", "landed_at")
    return (
        feed_df.groupBy(*DELIVERY_COLUMNS)
        .count()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            latest_row_count.alias("rows_kept"),
            (F.sum("count") - latest_row_count).alias("rows_dropped"),
        )
    )


def feed_latest_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feed with only the latest delivery of each file, and return a per-file summary.

    ``changed`` is true if the first and latest deliveries differ in any reading or its duplicate
    count. Only rows from redelivered files are shuffled for this comparison.
    """
    feed_df = read_table(spark, data_dir, FEED)
    files_df = stage(summarize_files(feed_df))
    redelivered_df = files_df.filter(F.col("n_deliveries") > 1).select(
        "file_name", "first_landed_at", "last_landed_at"
    )
    joined_df = skew_aware_join(feed_df, redelivered_df, "file_name")
    is_first, is_last = (
        F.col("landed_at") == F.col(column)
        for column in ("first_landed_at", "last_landed_at")
    )
    latest_df = joined_df.filter(F.coalesce(is_last, F.lit(True))).select(*FEED.columns)
    out_dir = resolve_output_folder(spark, "feed_latest_deliveries", out_dir)
    write_result(latest_df, out_dir, "sensor_feed")

    changes_df = (
        joined_df.filter(is_first | is_last)
        .groupBy("file_name", *READING_COLUMNS)
        .agg((F.count_if(is_first) != F.count_if(is_last)).alias("differs"))
        .groupBy("file_name")
        .agg(F.max("differs").alias("changed"))
    )
    return files_df.join(changes_df, "file_name", "left").withColumn(
        "changed", holds(F.col("changed"))
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per landing day how far readings lag behind the event-time high watermark of earlier deliveries.

    The maximum lag is the lookback window an incremental load needs. Future-dated readings are
    excluded, since a single skewed clock would make all other readings appear late.
    """
    readings_df = (
        read_table(spark, data_dir, FEED)
        .filter(is_plausible_time())
        .select("landed_at", "create_at")
    )
    arrivals_df = stage(
        readings_df.groupBy("landed_at").agg(F.max("create_at").alias("newest"))
    )
    watermarks_df = stage(
        with_preceding_aggregates(
            arrivals_df, [], to_ticks("landed_at"), {"front": (F.max, "newest")}
        ).drop("newest")
    )
    lag = F.greatest(F.col("front") - F.col("create_at"), F.lit(timedelta(0)))
    return (
        skew_aware_join(readings_df, watermarks_df, "landed_at")
        .select(day_of("landed_at").alias("landing_day"), lag.alias("lag"))
        .groupBy("landing_day")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(F.col("lag") > F.lit(threshold)).alias(name)
                for name, threshold in LAG_THRESHOLDS.items()
            ),
            interval_to_units(F.max("lag"), SECOND).alias("max_lag_seconds"),
        )
    )


def minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every minute of the feed period with its row count, sensor count and its file's first landing time."""
    feed_df = read_table(spark, data_dir, FEED)
    minute_spine_df = spark.range((PERIOD_END - PERIOD_START) // MINUTE + 1).select(
        (moment(PERIOD_START) + F.lit(MINUTE) * F.col("id")).alias("minute")
    )
    counts_df = (
        feed_df.filter(all_not_null("create_at"))
        .groupBy(to_ticks("create_at", MINUTE).alias("tick"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("sensor_serial").alias("n_sensors"),
        )
    )
    files_df = feed_df.groupBy("file_name").agg(
        F.min("landed_at").alias("file_landed_at")
    )
    return (
        minute_spine_df.join(
            counts_df, to_ticks("minute", MINUTE) == F.col("tick"), "left"
        )
        .join(
            files_df,
            F.concat(format_file_timestamp("minute"), F.lit(".parquet"))
            == F.col("file_name"),
            "left",
        )
        .select("minute", "n_rows", "n_sensors", "file_landed_at")
        .fillna(0, ["n_rows", "n_sensors"])
    )
