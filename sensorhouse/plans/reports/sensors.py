"""Sensor reports: roster, department assignments and reporting reliability."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.functions.columns import (
    value_at_max,
    zero_if_null,
    all_not_null,
    sum_if,
)
from sensorhouse.functions.readings import is_plausible_time
from sensorhouse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    day_of,
    days_between,
    from_ticks,
    moment,
    to_ticks,
    interval_to_units,
)
from sensorhouse.model import DELIVERY_COLUMNS, FEED, PERIOD_END, PERIOD_START, SENSOR
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.operators.minutes import pack_minutes, unpack_minutes
from sensorhouse.operators.running import Aggregate, with_preceding_aggregates
from sensorhouse.sources.staging import resolve_output_folder, stage
from sensorhouse.sources.tables import read_table, write_result

# A gap of up to this many minutes is a dropout; a longer one is a stop.
MAX_DROPOUT_MINUTES = 10


def sensor_roster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild and write the roster: each department's sensor serials and their slot counts.

    A report is the rows a sensor sent for one timestamp in one delivery. A sensor's slot count is its
    most frequent report size (ties: the smallest).
    """
    key_columns = ["department_name", "sensor_serial"]
    readings = read_table(spark, data_dir, FEED).filter(
        all_not_null(*key_columns, "create_at")
    )
    report_sizes = (
        readings.groupBy(*key_columns, "create_at", *DELIVERY_COLUMNS)
        .agg(F.count("*").alias("size"))
        .groupBy(*key_columns, "size")
        .agg(
            F.count("*").alias("n_reports"),
            F.min("create_at").alias("first_at"),
            F.max("create_at").alias("last_at"),
        )
    )
    roster = stage(
        report_sizes.groupBy(*key_columns).agg(
            F.sum("n_reports").alias("n_reports"),
            value_at_max("n_reports", "size").alias("slots"),
            F.max("size").alias("max_slots"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    totals = stage(
        roster.groupBy("department_name").agg(F.sum("slots").alias("department_slots"))
    )
    out_dir = resolve_output_folder(spark, "sensor_roster", out_dir)
    return write_result(
        skew_aware_join(roster, totals, "department_name"), out_dir, "roster"
    )


def roster_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of expected minutes that each stored sensor reported on each day of the period."""
    end_exclusive = moment(PERIOD_END + MINUTE)
    in_period = (F.col("create_at") >= moment(PERIOD_START)) & (
        F.col("create_at") < end_exclusive
    )
    readings = read_table(spark, data_dir, FEED).filter(
        all_not_null("sensor_serial") & in_period
    )
    reported_minutes = (
        pack_minutes(readings, ["sensor_serial"])
        .groupBy("sensor_serial", day_of(from_ticks("hour", HOUR)).alias("day"))
        .agg(F.sum(F.bit_count("minutes")).alias("n_minutes"))
    )
    sensor_days = read_table(spark, data_dir, SENSOR).withColumn(
        "day", F.explode(days_between(PERIOD_START, PERIOD_END))
    )
    expected_minutes = interval_to_units(
        F.least(F.lit(DAY), end_exclusive - F.col("day").cast("timestamp_ntz")), MINUTE
    )
    return skew_aware_join(
        sensor_days, reported_minutes, ["sensor_serial", "day"]
    ).select(
        "sensor_id",
        "day",
        "department_id",
        expected_minutes.cast("int").alias("minutes_expected"),
        zero_if_null("n_minutes").cast("int").alias("minutes_reported"),
        (zero_if_null("n_minutes") / expected_minutes).alias("completeness"),
    )


def silent_sensors(
    spark: SparkSession, data_dir: str, patience: timedelta = 7 * DAY
) -> DataFrame:
    """Return stored sensors that never reported, or were inactive for longer than ``patience`` as of the latest delivery.

    Future-dated readings do not count as activity.
    """
    feed = read_table(spark, data_dir, FEED)
    latest_first = F.struct(
        (-to_ticks("create_at")).alias("rank"),
        F.isnull("product_name").alias("blank"),
        "product_name",
    )
    last_readings = stage(
        feed.filter(all_not_null("sensor_serial") & is_plausible_time())
        .groupBy("sensor_serial")
        .agg(
            F.max("create_at").alias("last_at"),
            F.min(latest_first)["product_name"].alias("last_product"),
        )
    )
    inactive_duration = feed.select(F.max("landed_at")).scalar() - F.col("last_at")
    return (
        skew_aware_join(
            read_table(spark, data_dir, SENSOR), last_readings, "sensor_serial"
        )
        .filter(F.isnull("last_at") | (inactive_duration > F.lit(patience)))
        .withColumn("silent_hours", interval_to_units(inactive_duration, HOUR))
    )


def measure_gaps(feed: DataFrame) -> DataFrame:
    """Count each sensor's reported minutes and summarize the gaps between them."""
    minute_bitmaps = pack_minutes(
        feed.filter(all_not_null("sensor_serial", "create_at")), ["sensor_serial"]
    )
    # Shuffle the compact hourly bitmaps, then unpack to one row per minute. The time range bounds the rows per sensor.
    minutes = unpack_minutes(minute_bitmaps.repartition("sensor_serial"))
    gap = F.col("gap")
    previous_minute = F.lag("minute").over(
        Window.partitionBy("sensor_serial").orderBy("minute")
    )
    is_dropout = gap.between(1, MAX_DROPOUT_MINUTES)
    longest_gap = F.min(
        F.when(
            gap > 0,
            F.struct((-gap).alias("rank"), (F.col("minute") - gap).alias("start")),
        )
    )
    return (
        minutes.withColumn("gap", F.col("minute") - previous_minute - 1)
        .groupBy("sensor_serial")
        .agg(
            F.count("*").alias("n_minutes"),
            F.count_if(is_dropout).alias("n_dropouts"),
            sum_if(is_dropout, gap).alias("dropped_minutes"),
            F.count_if(gap > MAX_DROPOUT_MINUTES).alias("n_stops"),
            zero_if_null(F.max(gap)).alias("longest_gap"),
            from_ticks(longest_gap["start"], MINUTE).alias("longest_gap_from"),
        )
    )


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's short dropouts and longer stops separately."""
    return measure_gaps(read_table(spark, data_dir, FEED))


def build_department_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each sensor's department, with versions numbered from 1.

    Each timestamp takes its most frequent department (ties: the smallest name). Intervals are merged
    within each hour first. If a sensor flaps between departments, the resulting intervals are also
    numbered in time buckets, so no task sorts a sensor's entire history.
    """
    partition_keys = ["sensor_serial", "hour"]
    most_frequent_department = value_at_max("count", "department_name")
    assignments = (
        feed.filter(all_not_null("sensor_serial", "department_name", "create_at"))
        .groupBy("sensor_serial", "create_at", "department_name")
        .count()
        .withColumn("hour", to_ticks("create_at", HOUR))
        .repartition(*partition_keys)
        .groupBy(*partition_keys, F.col("create_at").alias("valid_from"))
        .agg(
            most_frequent_department.alias("department_name"), F.lit(1).alias("n_times")
        )
    )
    intervals = stage(
        _merge_adjacent_intervals(assignments, partition_keys).drop("hour", "version")
    )

    def with_preceding_sensor_aggregate(
        df: DataFrame, name: str, aggregate: Aggregate, value: Column
    ) -> DataFrame:
        measure = {name: (aggregate, value)}
        return with_preceding_aggregates(
            df, ["sensor_serial"], to_ticks("valid_from"), measure, mostly_small=True
        )

    lagged = with_preceding_sensor_aggregate(
        intervals, "previous", F.max, F.struct("valid_from", "department_name")
    )
    change_flag = (
        ~F.col("department_name").eqNullSafe(F.col("previous.department_name"))
    ).cast("long")
    cumulative = with_preceding_sensor_aggregate(
        stage(lagged.withColumn("changes", change_flag)),
        "earlier",
        F.sum,
        F.col("changes"),
    )
    version = (zero_if_null("earlier") + F.col("changes")).cast("int").alias("version")
    versions = stage(
        cumulative.groupBy("sensor_serial", version, "department_name").agg(
            F.min("valid_from").alias("valid_from"), F.sum("n_times").alias("n_times")
        )
    )
    end_times = versions.selectExpr(
        "sensor_serial", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["sensor_serial", "version"], "left").select(
        "sensor_serial",
        "version",
        "department_name",
        "valid_from",
        "valid_to",
        "n_times",
    )


def _merge_adjacent_intervals(
    intervals: DataFrame, partition_keys: list[str]
) -> DataFrame:
    time_window = Window.partitionBy(*partition_keys).orderBy("valid_from")
    change_flag = ~F.col("department_name").eqNullSafe(
        F.lag("department_name").over(time_window)
    )
    return (
        intervals.withColumn("changes", change_flag)
        .withColumn("version", F.count_if("changes").over(time_window).cast("int"))
        .groupBy(*partition_keys, "version", "department_name")
        .agg(F.min("valid_from").alias("valid_from"), F.sum("n_times").alias("n_times"))
    )


def sensor_department_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each sensor's department history as contiguous, non-overlapping validity intervals."""
    versions = build_department_history(read_table(spark, data_dir, FEED))
    out_dir = resolve_output_folder(spark, "sensor_department_history", out_dir)
    return write_result(versions, out_dir, "department_history")
