"""Distinct counts, quantiles, heavy hitters and membership from mergeable sketches."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import any_of, all_not_null, unpivot_columns
from sensorhouse.functions.readings import ingestion_delay
from sensorhouse.functions.times import SECOND, day_of, interval_to_units
from sensorhouse.model import (
    FEED,
    NAME_COLUMNS,
    PRODUCT,
    READING_KEY,
    READING_LOG,
    SENSOR,
)
from sensorhouse.operators.bloom import build_bloom_filter, probe_bloom_filter
from sensorhouse.operators.codes import NameEncoder
from sensorhouse.operators.dimensions import with_dimension_ids
from sensorhouse.operators.joins import get_shuffle_partitions
from sensorhouse.sources.staging import resolve_output_folder, stage
from sensorhouse.sources.tables import read_table, write_result

# HyperLogLog with 2**12 registers: at most 4 KB, and a standard error of 1.6%.
HLL_BITS = 12

# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Tracking this many values keeps the count error within 0.1% of the total row count.
TRACKED_VALUES = 2_000


def build_daily_sketches(feed_df: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of sensor serials and products per department and day."""

    def build_hll_sketch(column: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(all_not_null(column), F.xxhash64(column)), HLL_BITS
        )

    return (
        feed_df.filter(all_not_null("department_name", "create_at"))
        .groupBy("department_name", day_of("create_at").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            build_hll_sketch("sensor_serial").alias("sensors"),
            build_hll_sketch("product_name").alias("products"),
        )
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Roll up daily sketches into distinct sensor and product estimates at day, department and total level."""
    level = (
        F.when(F.grouping("day") == 0, "day")
        .when(F.grouping("department_name") == 0, "department")
        .otherwise("total")
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(column)).alias(f"est_{column}")
        for column in ("sensors", "products")
    )
    return (
        sketches_df.rollup("department_name", "day")
        .agg(level.alias("level"), F.sum("n_rows").alias("n_rows"), *estimates)
        .select(
            "level", "department_name", "day", "n_rows", "est_sensors", "est_products"
        )
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily sketches per department, then estimate distinct sensors and products from the sketches alone."""
    sketches_df = build_daily_sketches(read_table(spark, data_dir, FEED))
    out_dir = resolve_output_folder(spark, "approx_distinct_counts", out_dir)
    return estimate_distinct_counts(
        write_result(sketches_df, out_dir, "daily_summaries")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 ingestion delay per department, in seconds."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        interval_to_units(ingestion_delay(), SECOND),
        list(quantiles.values()),
        QUANTILE_ACCURACY,
    )
    return (
        read_table(spark, data_dir, FEED)
        .filter(all_not_null("create_at"))
        .groupBy("department_name")
        .agg(
            F.count("*").alias("n_rows"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the departments, serials and products that account for roughly ``share`` or more of the feed's rows.

    The result includes every value at or above ``share`` and none below half of it. Only frequent-items
    sketches are shuffled, and they are merged in two stages so that no single task receives them all.
    """
    threshold = 0.75 * share
    max_items_tracked = F.lit(max(TRACKED_VALUES, ceil(20 / share)))
    feed_df = read_table(spark, data_dir, FEED)
    partial_df = feed_df.groupBy(
        (F.spark_partition_id() % get_shuffle_partitions(feed_df)).alias("group")
    ).agg(
        F.count("*").alias("n_rows"),
        *(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), max_items_tracked
            ).alias(column)
            for column in NAME_COLUMNS
        ),
    )
    # Group by a constant so an empty feed yields no rows; combining requires at least one sketch.
    merged_df = partial_df.groupBy(F.lit(True)).agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            F.call_function(
                "approx_top_k_combine", F.col(column), max_items_tracked
            ).alias(column)
            for column in NAME_COLUMNS
        ),
    )
    top_k_by_column = {
        column: F.call_function(
            "approx_top_k_estimate", F.col(column), F.lit(ceil(1 / threshold) + 1)
        )
        for column in NAME_COLUMNS
    }
    return (
        merged_df.select(
            "n_rows", unpivot_columns("column_name", "top", **top_k_by_column)
        )
        .select("n_rows", "column_name", F.inline("top"))
        .filter(all_not_null("item") & (F.col("count") >= threshold * F.col("n_rows")))
        .select(
            "column_name",
            F.col("item").alias("value"),
            F.col("count").alias("est_rows"),
        )
    )


def approx_stored_fact_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of ``reading_log`` and count the feed rows that may already be stored, per landing day.

    All other rows are guaranteed to be new, so a load can skip the exact comparison for them.
    """
    feed_df, facts_df, product_df, sensor_df = (
        read_table(spark, data_dir, table)
        for table in (FEED, READING_LOG, PRODUCT, SENSOR)
    )
    out_dir = resolve_output_folder(spark, "approx_stored_fact_filter", out_dir)
    filter_df = write_result(
        build_bloom_filter(facts_df, READING_KEY, facts_df.count()),
        out_dir,
        "fact_filter",
    )

    has_unknown_name = any_of(
        *(
            all_not_null(table.name_column) & F.isnull(table.id_column)
            for table in (SENSOR, PRODUCT)
        )
    )
    encoder = NameEncoder(
        feed_df, product_df, sensor_df, columns=("sensor_serial", "product_name")
    )
    with_ids_df = with_dimension_ids(
        *map(
            encoder.encode,
            (
                feed_df.withColumn("landing_day", day_of("landed_at")),
                product_df,
                sensor_df,
            ),
        )
    )
    # Stage the result, or the probe's hot key detection would run both joins a second time.
    readings_df = stage(
        with_ids_df.select(
            *READING_KEY, "landing_day", has_unknown_name.alias("is_unknown")
        )
    )
    probed_df = probe_bloom_filter(readings_df, READING_KEY, filter_df, "in_filter")
    return probed_df.groupBy("landing_day").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("in_filter") & ~F.col("is_unknown")).alias("n_maybe_stored"),
    )
