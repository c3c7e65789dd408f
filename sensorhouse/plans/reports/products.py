"""Product reports: top products, shelf life, runs and changeovers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.functions.columns import (
    truncate_divide,
    zero_if_null,
    all_not_null,
    sum_if,
)
from sensorhouse.functions.readings import shelf_life
from sensorhouse.functions.times import DAY, MICROSECOND, MINUTE, from_ticks, to_ticks
from sensorhouse.model import FEED, SHELF_LIFE_DAYS
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.operators.running import with_preceding_aggregates
from sensorhouse.sources.staging import stage
from sensorhouse.sources.tables import read_table

MICROS_PER_DAY = DAY // MICROSECOND


def top_products_per_department(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return each department's top products by reading count (ties: by name), with their share of its readings.

    Spark keeps only each task's top rows per department before the shuffle, which avoids a full
    sort of any department.
    """
    readings = read_table(spark, data_dir, FEED).filter(
        all_not_null("department_name", "product_name")
    )
    counts = stage(
        readings.groupBy("department_name", "product_name").agg(
            F.count("*").alias("n_readings")
        )
    )
    totals = counts.groupBy("department_name").agg(F.sum("n_readings").alias("total"))
    rank_window = Window.partitionBy("department_name").orderBy(
        F.desc("n_readings"), "product_name"
    )
    top_products = counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
    return top_products.join(totals, "department_name").select(
        "department_name",
        "place",
        "product_name",
        "n_readings",
        (F.col("n_readings") / F.col("total")).alias("share"),
    )


def shelf_life_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's shelf life distribution and exact median in days, to detect mislabelled goods.

    The median is derived from a running count over the product's distinct shelf lives.
    """
    shelf_life_micros = F.col("life")
    histogram = stage(
        read_table(spark, data_dir, FEED)
        .filter(all_not_null("product_name"))
        .groupBy(
            "product_name",
            truncate_divide(shelf_life(), F.lit(MICROSECOND)).alias("life"),
        )
        .count()
    )
    standard_durations = {
        f"n_{days}": days * MICROS_PER_DAY for days in SHELF_LIFE_DAYS
    }
    profile = histogram.groupBy("product_name").agg(
        *(
            sum_if(shelf_life_micros == duration, "count").alias(name)
            for name, duration in standard_durations.items()
        ),
        sum_if(shelf_life_micros <= 0, "count").alias("n_expired"),
        sum_if(
            (shelf_life_micros > 0)
            & ~shelf_life_micros.isin(list(standard_durations.values())),
            "count",
        ).alias("n_other"),
        sum_if(shelf_life_micros.isNull(), "count").alias("n_unknown"),
    )

    non_null_histogram = histogram.filter(all_not_null(shelf_life_micros))
    totals = non_null_histogram.groupBy("product_name").agg(
        F.sum("count").alias("total")
    )
    cumulative = with_preceding_aggregates(
        non_null_histogram,
        ["product_name"],
        shelf_life_micros,
        {"shorter": (F.sum, "count")},
    )
    # The median is the midpoint of the one or two adjacent values with at most half of the rows on either side.
    n_shorter = zero_if_null("shorter")
    total = F.col("total")
    medians = (
        skew_aware_join(
            cumulative, totals, "product_name", keys_from=non_null_histogram
        )
        .filter((2 * n_shorter <= total) & (2 * (n_shorter + F.col("count")) >= total))
        .groupBy("product_name")
        .agg(
            (
                (F.min(shelf_life_micros) + F.max(shelf_life_micros))
                / (2 * MICROS_PER_DAY)
            ).alias("median_days")
        )
    )
    return profile.join(medians, "product_name", "left")


def product_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group readings into runs of consecutive minutes in which a sensor read the same product.

    Other products in the same minutes do not end a run, so a sensor's runs may overlap.
    """
    key_columns = ["sensor_serial", "product_name"]
    minutes = (
        _read_product_observations(spark, data_dir)
        .groupBy(*key_columns, "minute")
        .agg(
            F.count("*").alias("n_readings"),
            F.min("product_expire").alias("first_expire"),
        )
    )
    # One row per minute, so the time range bounds the window size. Minute minus row number is constant within a run.
    run_id = F.col("minute") - F.row_number().over(
        Window.partitionBy(*key_columns).orderBy("minute")
    )
    return (
        minutes.withColumn("run", run_id)
        .groupBy(*key_columns, "run")
        .agg(
            from_ticks(F.min("minute"), MINUTE).alias("first_minute"),
            from_ticks(F.max("minute"), MINUTE).alias("last_minute"),
            F.sum("n_readings").alias("n_readings"),
            F.min("first_expire").alias("first_expire"),
        )
        .drop("run")
    )


def product_changeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from one product to another in consecutive minutes on the same sensor.

    Only minutes in which the sensor read exactly one product are considered.
    """
    single_product_minutes = (
        _read_product_observations(spark, data_dir)
        .groupBy("sensor_serial", "minute")
        .agg(
            F.min("product_name").alias("to_product"),
            F.max("product_name").alias("other"),
        )
        .filter(F.col("to_product") == F.col("other"))
    )
    # One row per minute, so the time range bounds each sensor's window size.
    minute_window = Window.partitionBy("sensor_serial").orderBy("minute")
    previous_product = F.when(
        F.lag("minute").over(minute_window) == F.col("minute") - 1,
        F.lag("to_product").over(minute_window),
    )
    changeovers = stage(
        single_product_minutes.withColumn("from_product", previous_product)
        .filter(F.col("from_product") != F.col("to_product"))
        .groupBy("from_product", "to_product")
        .agg(
            F.count("*").alias("n_changeovers"),
            F.count_distinct("sensor_serial").alias("n_sensors"),
        )
    )
    totals = changeovers.groupBy("from_product").agg(
        F.sum("n_changeovers").alias("total")
    )
    return (
        skew_aware_join(changeovers, totals, "from_product")
        .withColumn("share", F.col("n_changeovers") / F.col("total"))
        .drop("total")
    )


def _read_product_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, FEED).filter(
        all_not_null("sensor_serial", "product_name", "create_at")
    )
    return readings.withColumn("minute", to_ticks("create_at", MINUTE))
