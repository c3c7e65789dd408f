"""Resampling of the feed into a per-sensor time series at one-minute intervals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.functions.columns import truncate_divide, all_not_null
from sensorhouse.functions.times import MINUTE, from_ticks, to_ticks
from sensorhouse.model import FEED
from sensorhouse.operators.gathering import gather_by_sensor
from sensorhouse.sources.staging import resolve_output_folder
from sensorhouse.sources.tables import read_table, small_splits, write_result

MAX_GAP_MINUTES = 10

_BLOCK_MINUTES = 1440


def resample_by_minute(
    feed: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Resample to one row per serial and observed minute, forward-filling gaps of at most ``max_gap_minutes``.

    Each minute takes its most frequent product (the smallest on ties), and filled minutes take the preceding
    product. Rows are shuffled once, by serial and day. A window partition is bounded to one day's minutes
    plus the first few of the next day, regardless of how many readings a serial has.
    """
    minute = F.col("minute")
    block = truncate_divide("minute", _BLOCK_MINUTES)
    candidate = F.when(
        all_not_null("product_name"),
        F.struct((-F.col("count")).alias("rank"), "product_name"),
    )
    lookback_block = truncate_divide(minute - max_gap_minutes - 1, _BLOCK_MINUTES)
    readings_by_block = (
        feed.filter(all_not_null("sensor_serial", "create_at"))
        .select(
            "sensor_serial",
            to_ticks("create_at", MINUTE).alias("minute"),
            "product_name",
        )
        .withColumn("block", F.explode(F.sequence(lookback_block, block)))
    )
    observed = (
        gather_by_sensor(readings_by_block, "block")
        .groupBy("sensor_serial", "block", "minute", "product_name")
        .count()
        .groupBy("sensor_serial", "block", "minute")
        .agg(
            F.min(candidate)["product_name"].alias("product_name"),
            F.sum("count").alias("n_readings"),
        )
    )
    gap = (
        F.lead(minute).over(
            Window.partitionBy("sensor_serial", "block").orderBy(minute)
        )
        - minute
        - 1
    )
    age = F.col("age_minutes")
    return (
        observed.withColumn(
            "n_filled", F.when(gap <= max_gap_minutes, gap).otherwise(0).cast("int")
        )
        .filter(F.col("block") == block)
        .withColumn("age_minutes", F.explode(F.sequence(F.lit(0), "n_filled")))
        .select(
            "sensor_serial",
            from_ticks(minute + age, MINUTE).alias("minute"),
            "product_name",
            F.when(age == 0, F.col("n_readings")).otherwise(0).alias("n_readings"),
            age,
        )
    )


def sensor_minute_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per sensor and active minute, aggregating its slots and filling gaps of up to ten minutes."""
    series = resample_by_minute(read_table(spark, data_dir, FEED))
    with small_splits(spark):
        return write_result(
            series,
            resolve_output_folder(spark, "sensor_minute_series", out_dir),
            "minute_series",
        )
