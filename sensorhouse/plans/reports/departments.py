"""Department activity reports by minute, day and week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.functions.columns import (
    value_at_max,
    holds,
    zero_if_null,
    all_not_null,
)
from sensorhouse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    day_of,
    days_between,
    from_ticks,
    moment,
    week_of,
)
from sensorhouse.model import FEED, PERIOD_END, PERIOD_START
from sensorhouse.operators.minutes import pack_minutes, unpack_minutes
from sensorhouse.sources.staging import stage
from sensorhouse.sources.tables import read_table

FIRST_DAY = PERIOD_START.date()
LAST_FULL_DAY = PERIOD_END.date() - DAY


def department_peak_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minute with the most reporting sensors per department and day (ties: the earliest)."""
    readings = read_table(spark, data_dir, FEED).filter(
        all_not_null("department_name", "sensor_serial", "create_at")
    )
    minute_bitmaps = stage(pack_minutes(readings, ["department_name", "sensor_serial"]))
    sensor_counts = minute_bitmaps.groupBy(
        "department_name", day_of(from_ticks("hour", HOUR)).alias("day")
    ).agg(F.count_distinct("sensor_serial").alias("n_sensors"))
    peak_minute = value_at_max("count", "minute")
    activity = (
        unpack_minutes(minute_bitmaps)
        .groupBy("department_name", "minute")
        .count()
        .groupBy("department_name", day_of(from_ticks("minute", MINUTE)).alias("day"))
        .agg(
            F.count("*").cast("int").alias("active_minutes"),
            F.max("count").alias("peak_sensors"),
            from_ticks(peak_minute, MINUTE).alias("peak_minute"),
            F.avg("count").alias("mean_sensors"),
        )
    )
    return sensor_counts.join(activity, ["department_name", "day"])


def daily_volumes(feed: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count daily readings for each department active in the inclusive date range, filling missing days with 0."""
    day = day_of("create_at")
    readings = feed.filter(
        all_not_null("department_name")
        & day.between(day_of(moment(first_day)), day_of(moment(last_day)))
    )
    return (
        readings.groupBy("department_name", day.alias("day"))
        .count()
        .groupBy("department_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias("by_day")
        )
        .withColumn("day", F.explode(days_between(first_day, last_day)))
        .select(
            "department_name",
            "day",
            zero_if_null(F.try_element_at("by_day", "day")).alias("n_readings"),
        )
    )


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, factor: int = 3
) -> DataFrame:
    """Flag days with volume above ``factor`` times, or below ``1 / factor`` of, the prior mean for that weekday."""
    prior_weekdays_window = (
        Window.partitionBy("department_name", F.weekday("day"))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_days, total = F.col("n_days"), F.col("total")
    # Cross-multiply to keep the comparisons in integer arithmetic.
    scaled = F.col("n_readings") * n_days
    flag = (
        F.when(scaled > factor * total, "high")
        .when(factor * scaled < total, "low")
        .otherwise("normal")
    )
    return (
        daily_volumes(read_table(spark, data_dir, FEED), FIRST_DAY, LAST_FULL_DAY)
        .withColumns(
            {
                "n_days": F.count("*").over(prior_weekdays_window),
                "total": F.sum("n_readings").over(prior_weekdays_window),
            }
        )
        .filter(n_days > 0)
        .select(
            "department_name",
            "day",
            "n_readings",
            (total / n_days).alias("usual"),
            flag.alias("flag"),
        )
    )


def sensor_weekly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sensors per department and week: new, retained, reactivated, and inactive the following week."""
    key_columns = ["department_name", "sensor_serial"]
    readings = read_table(spark, data_dir, FEED).filter(
        all_not_null(*key_columns, "create_at")
    )
    week_window = Window.partitionBy(*key_columns).orderBy("week_start")
    days_since = F.col("days_since")
    days_until = F.col("days_until")
    return (
        readings.select(*key_columns, week_of("create_at").alias("week_start"))
        .distinct()
        .withColumns(
            {
                "days_since": F.datediff(
                    "week_start", F.lag("week_start").over(week_window)
                ),
                "days_until": F.datediff(
                    F.lead("week_start").over(week_window), "week_start"
                ),
            }
        )
        .groupBy("department_name", "week_start")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(days_since.isNull()).alias("n_new"),
            F.count_if(days_since == 7).alias("n_staying"),
            F.count_if(days_since > 7).alias("n_back"),
            F.count_if(~holds(days_until == 7)).alias("n_leaving"),
        )
    )
