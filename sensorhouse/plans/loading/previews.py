"""Dry runs and preflight checks that preview a load without modifying the warehouse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.functions.columns import holds, all_not_null, sum_if
from sensorhouse.functions.names import has_long_name, is_too_long
from sensorhouse.model import (
    DELIVERY_COLUMNS,
    DEPARTMENT,
    DIMENSIONS,
    FEED,
    PRODUCT,
    READING_LOG,
    SENSOR,
)
from sensorhouse.operators.bags import count_rows_per_side
from sensorhouse.operators.dimensions import (
    unpivot_feed_names,
    read_dimension_names,
    with_dimension_names,
)
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.plans.loading.dimensions import registered_pairs
from sensorhouse.sources.staging import stage
from sensorhouse.sources.tables import read_table, create_small_df


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's existing rows and the candidates an incremental load would reject, skip or insert.

    Candidates are distinct names for a dimension and feed rows for ``reading_log``. A row with a name
    over the length limit is rejected, as is any name that occurs only in such rows.
    """
    feed = read_table(spark, data_dir, FEED).withColumn("refused", has_long_name())
    existing = {
        table.name: read_table(spark, data_dir, table)
        for table in (*DIMENSIONS, READING_LOG)
    }

    # Both aggregates have one row per value, with its candidate count, rejection flag and stored count.
    is_from_feed = all_not_null("refused")
    name_counts = (
        feed.select(unpivot_feed_names(), "refused")
        .filter(all_not_null("name"))
        .unionByName(
            read_dimension_names(lambda table: existing[table.name]),
            allowMissingColumns=True,
        )
        .groupBy("table_name", "name")
        .agg(
            F.max(is_from_feed).cast("long").alias("n_fed"),
            F.min("refused").alias("refused"),
            F.count_if(~is_from_feed).alias("n_stored"),
        )
        .drop("name")
    )
    facts = with_dimension_names(
        existing[READING_LOG.name], existing[PRODUCT.name], existing[SENSOR.name]
    )
    reading_keys = [
        "refused",
        "sensor_serial",
        "product_name",
        "create_at",
        "product_expire",
    ]
    reading_counts = count_rows_per_side(
        feed, facts.withColumn("refused", F.lit(False)), reading_keys
    ).select(
        F.lit(READING_LOG.name).alias("table_name"),
        F.col("n_left").alias("n_fed"),
        "refused",
        F.col("n_right").alias("n_stored"),
    )
    table_names = create_small_df(
        spark, "table_name string", [(name,) for name in existing]
    )

    is_rejected = holds(F.col("refused"))
    is_stored = F.col("n_stored") > 0
    return (
        name_counts.unionByName(reading_counts)
        .unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            sum_if(is_stored, "n_stored").alias("n_stored"),
            sum_if(F.lit(True), "n_fed").alias("n_candidates"),
            sum_if(is_rejected, "n_fed").alias("n_refused"),
            sum_if(~is_rejected & is_stored, "n_fed").alias("n_known"),
            sum_if(~is_rejected & ~is_stored, "n_fed").alias("n_new"),
        )
    )


def run_preflight_checks(
    feed: DataFrame, sensor: DataFrame, department: DataFrame
) -> DataFrame:
    """Return each delivery's row count, conflicting serial count and the table where a strict load would fail.

    A serial conflicts if the delivery lists it under multiple departments (null counts as one), or
    if it already exists and the delivery lists it under a department it is not registered to.
    """
    pair_columns = ["sensor_serial", "department_name"]
    conflict_candidates = stage(_find_conflict_candidates(feed, sensor, department))
    # Keep the serial only for conflict candidates, so all other rows aggregate to one row per delivery.
    flagged = skew_aware_join(
        feed, conflict_candidates, pair_columns, match_nulls=True
    ).select(
        *DELIVERY_COLUMNS,
        *(
            F.when(all_not_null("misfiled"), F.col(column)).alias(column)
            for column in pair_columns
        ),
        "misfiled",
        F.when(is_too_long("department_name"), 1)
        .when(is_too_long("product_name"), 2)
        .when(is_too_long("sensor_serial"), 3)
        .alias("step"),
    )
    has_multiple_departments = (
        F.min("department_name") != F.max("department_name")
    ) | (F.count("department_name").between(1, F.count("*") - 1))
    serial_stats = flagged.groupBy(*DELIVERY_COLUMNS, "sensor_serial").agg(
        F.count("*").alias("n_rows"),
        F.min("step").alias("step"),
        (F.max("misfiled") | has_multiple_departments).alias("clashes"),
    )
    failing_step = F.min("step")
    n_conflicts = F.count_if("clashes")
    failing_table = (
        F.when(failing_step == 1, DEPARTMENT.name)
        .when(failing_step == 2, PRODUCT.name)
        .when((failing_step == 3) | (n_conflicts > 0), SENSOR.name)
        .otherwise("none")
    )
    return serial_stats.groupBy(*DELIVERY_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows"),
        n_conflicts.alias("n_clashes"),
        failing_table.alias("stops_at"),
    )


def _find_conflict_candidates(
    feed: DataFrame, sensor: DataFrame, department: DataFrame
) -> DataFrame:
    """Return the small set of (serial, department) pairs in the feed that could conflict.

    A pair qualifies if its serial exists but is not registered to that department (``misfiled``), or
    if its serial has multiple otherwise valid pairs.
    """
    pair_columns = ["sensor_serial", "department_name"]
    feed_pairs = (
        feed.select(*pair_columns).filter(all_not_null("sensor_serial")).distinct()
    )
    is_mismatched = F.col("misfiled")
    return (
        feed_pairs.join(
            registered_pairs(sensor, department).withColumn(
                "is_registered", F.lit(True)
            ),
            pair_columns,
            "left",
        )
        .join(
            sensor.select("sensor_serial", F.lit(True).alias("is_stored")).distinct(),
            "sensor_serial",
            "left",
        )
        .select(
            *pair_columns,
            (all_not_null("is_stored") & ~all_not_null("is_registered")).alias(
                "misfiled"
            ),
        )
        .withColumn(
            "n_proper",
            F.count_if(~is_mismatched).over(Window.partitionBy("sensor_serial")),
        )
        .filter(is_mismatched | (F.col("n_proper") > 1))
        .drop("n_proper")
    )


def load_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table where a strict load would fail for each delivered file, checked independently."""
    return run_preflight_checks(
        *(read_table(spark, data_dir, table) for table in (FEED, SENSOR, DEPARTMENT))
    )
