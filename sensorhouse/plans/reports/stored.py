"""Summaries of the facts in ``reading_log``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.functions.columns import all_not_null
from sensorhouse.functions.times import day_of
from sensorhouse.model import DEPARTMENT, PRODUCT, READING_LOG, SENSOR
from sensorhouse.operators.dimensions import with_department_id, with_name
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.sources.staging import resolve_output_folder
from sensorhouse.sources.tables import read_table, write_result


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading, sensor and product counts and the expiry range per department.

    Departments without facts have zero counts. Facts with no matching department are grouped under a null id.
    """
    facts, sensor, department = (
        read_table(spark, data_dir, t) for t in (READING_LOG, SENSOR, DEPARTMENT)
    )
    expiry_range = [
        F.min("first_expire").alias("first_expire"),
        F.max("last_expire").alias("last_expire"),
    ]
    sensor_product_stats = facts.groupBy("sensor_id", "product_id").agg(
        F.count("*").alias("n_readings"),
        F.min("product_expire").alias("first_expire"),
        F.max("product_expire").alias("last_expire"),
    )
    assigned_sensors = skew_aware_join(sensor, department, "department_id", "left_semi")
    summary = (
        with_department_id(sensor_product_stats, assigned_sensors)
        .groupBy("department_id")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.count_distinct("sensor_id").alias("n_sensors"),
            F.count_distinct("product_id").alias("n_products"),
            *expiry_range,
        )
    )
    return department.join(summary, "department_id", "full").fillna(
        0, ["n_readings", "n_sensors", "n_products"]
    )


def readings_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write reading and distinct sensor counts by department, product and day, with subtotals and a grand total.

    ``level`` identifies each row's grain, which distinguishes a subtotal from a group with a null key.
    """
    facts, sensor = (
        read_table(spark, data_dir, table) for table in (READING_LOG, SENSOR)
    )
    daily_counts = facts.groupBy(
        "sensor_id", "product_id", day_of("create_at").alias("day")
    ).count()
    level = (
        F.when(F.grouping("day") == 0, "day")
        .when(F.grouping("product_id") == 0, "product")
        .when(F.grouping("department_id") == 0, "department")
        .otherwise("total")
    )
    rollup = (
        with_department_id(daily_counts, sensor)
        .rollup("department_id", "product_id", "day")
        .agg(
            level.alias("level"),
            F.sum("count").alias("n_readings"),
            F.count_distinct("sensor_id").alias("n_sensors"),
        )
        .select(
            "level", "department_id", "product_id", "day", "n_readings", "n_sensors"
        )
    )
    out_dir = resolve_output_folder(spark, "readings_rollup", out_dir)
    return write_result(rollup, out_dir, "readings_rollup")


def expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product and expiry day, count the recorded units expiring on that day, within a week of it, and after it."""
    facts, product = (
        read_table(spark, data_dir, table) for table in (READING_LOG, PRODUCT)
    )
    daily_counts = (
        facts.filter(all_not_null("product_id", "product_expire"))
        .groupBy("product_id", day_of("product_expire").alias("expire_day"))
        .agg(F.count("*").alias("n_expiring"))
    )
    # One row per day, so the date range bounds each product's window size.
    expiry_window = Window.partitionBy("product_id").orderBy(
        F.unix_date("expire_day").desc()
    )
    total_units = F.sum("n_expiring")
    return with_name(daily_counts, product, PRODUCT).select(
        "product_id",
        "expire_day",
        "product_name",
        "n_expiring",
        total_units.over(expiry_window.rangeBetween(-6, 0)).alias("n_within_week"),
        (total_units.over(expiry_window) - F.col("n_expiring")).alias("n_remaining"),
    )
