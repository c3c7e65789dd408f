"""Warehouse content checks: feed reconciliation, unused dimension rows and validation samples."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.functions.columns import all_not_null, unpivot_columns
from sensorhouse.functions.draws import random_bits
from sensorhouse.functions.times import day_of
from sensorhouse.model import DATALOG, DEPARTMENT, FEED, PRODUCT, READING_LOG, SENSOR
from sensorhouse.operators.bags import count_rows_per_side, union_all
from sensorhouse.operators.dimensions import (
    unpivot_feed_names,
    read_dimension_names,
    with_department_id,
    with_dimension_names,
)
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.sources.staging import resolve_output_folder, stage
from sensorhouse.sources.tables import read_table, write_result


def warehouse_reconcile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the feed with ``reading_log``, including duplicates, and count missing and extra rows per day.

    Readings whose counts differ are written out with both counts.
    """
    feed, facts, product, sensor = (
        read_table(spark, data_dir, t) for t in (FEED, READING_LOG, PRODUCT, SENSOR)
    )
    key_columns = ["sensor_serial", "product_name", "create_at", "product_expire"]
    n_feed = F.col("n_feed")
    n_stored = F.col("n_stored")
    counts = count_rows_per_side(
        feed, with_dimension_names(facts, product, sensor), key_columns
    ).toDF(*key_columns, "n_feed", "n_stored")
    out_dir = resolve_output_folder(spark, "warehouse_reconcile", out_dir)
    differences = write_result(
        counts.filter(n_feed != n_stored), out_dir, "differences"
    )

    # The totals only need a single-column scan, which avoids recomputing the comparison.
    feed_counts = feed.select("create_at", F.lit(1).alias("n_feed"))
    mismatch_counts = differences.select(
        "create_at",
        F.greatest(n_feed - n_stored, F.lit(0)).alias("n_missing"),
        F.greatest(n_stored - n_feed, F.lit(0)).alias("n_extra"),
    )
    daily_counts = (
        feed_counts.unionByName(mismatch_counts, allowMissingColumns=True)
        .groupBy(day_of("create_at").alias("day"))
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("n_feed", "n_missing", "n_extra")
            )
        )
        .fillna(0)
    )
    n_matched = n_feed - F.col("n_missing")
    return daily_counts.select(
        "day",
        "n_feed",
        (n_matched + F.col("n_extra")).alias("n_stored"),
        n_matched.alias("n_matched"),
        "n_missing",
        "n_extra",
    )


def unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension rows that no fact references, flagging those still in the feed, which a load would recreate."""
    facts = union_all(
        read_table(spark, data_dir, table) for table in (DATALOG, READING_LOG)
    )
    referenced_ids = stage(
        facts.select(
            unpivot_columns(
                "table_name", "id", product="product_id", sensor="sensor_id"
            )
        ).distinct()
    )
    referenced_departments = (
        read_table(spark, data_dir, SENSOR)
        .join(
            referenced_ids.filter(F.col("table_name") == SENSOR.name),
            F.col("sensor_id") == F.col("id"),
            "left_semi",
        )
        .select(F.lit(DEPARTMENT.name), "department_id")
        .distinct()
    )
    dimension_rows = read_dimension_names(partial(read_table, spark, data_dir))
    unused = dimension_rows.join(
        referenced_ids.union(referenced_departments), ["table_name", "id"], "left_anti"
    )

    feed_names = stage(
        read_table(spark, data_dir, FEED)
        .select(unpivot_feed_names())
        .distinct()
        .withColumn("in_feed", F.lit(True))
    )
    return skew_aware_join(
        unused, feed_names, ["table_name", "name"], keys_from=dimension_rows
    ).withColumn("in_feed", all_not_null("in_feed"))


def validation_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a deterministic, uniform sample of ``size`` facts per department for spot-checking a load.

    Selects the facts with the lowest id hashes. Spark applies the per-group limit in each task
    before the shuffle, so a large department is never shuffled in full to one partition.
    """
    facts, product, sensor = (
        read_table(spark, data_dir, table) for table in (READING_LOG, PRODUCT, SENSOR)
    )
    sample_window = Window.partitionBy("department_id").orderBy(
        random_bits(seed, "sample", "log_id"), "log_id"
    )
    sampled_facts = stage(
        with_department_id(facts, sensor)
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= size)
    )
    sensor_counts = facts.groupBy("sensor_id").count()
    department_counts = (
        with_department_id(sensor_counts, sensor)
        .groupBy("department_id")
        .agg(F.sum("count").alias("n_group"))
    )
    sample = skew_aware_join(
        with_dimension_names(sampled_facts, product, sensor),
        stage(department_counts),
        "department_id",
        match_nulls=True,
        keys_from=sampled_facts,
    )
    return sample.select(
        "department_id",
        "place",
        "n_group",
        "log_id",
        "create_at",
        "sensor_serial",
        "product_name",
    )
