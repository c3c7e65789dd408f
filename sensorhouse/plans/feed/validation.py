"""Row-level validation of the feed against its format rules and the warehouse constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import (
    all_of,
    zero_if_null,
    all_not_null,
    unpivot_columns,
    sum_if,
)
from sensorhouse.functions.names import (
    truncate_name,
    has_long_name,
    is_lowercase_alpha,
    exceeds_name_limit,
)
from sensorhouse.functions.readings import has_usual_shelf_life
from sensorhouse.functions.times import MICROSECOND, MINUTE, to_ticks
from sensorhouse.model import FEED, NAME_COLUMNS, NAME_LENGTHS, READING_COLUMNS
from sensorhouse.operators.codes import NameEncoder
from sensorhouse.operators.constraints import find_length_violations
from sensorhouse.sources.staging import resolve_output_folder, stage
from sensorhouse.sources.tables import (
    read_table,
    create_small_df,
    unsorted_writes,
    write_result,
)


def first_validation_error() -> Column:
    """Return the first format rule that a row violates, or null. Duplicates and late arrivals are allowed."""
    has_valid_names = all_of(
        *(
            is_lowercase_alpha(name, length, length)
            for name, length in NAME_LENGTHS.items()
        )
    )
    return (
        F.when(~all_not_null(*READING_COLUMNS), "missing_value")
        .when(has_long_name(), "too_long")
        .when(~has_valid_names, "bad_name")
        .when(to_ticks("create_at") % (MINUTE // MICROSECOND) != 0, "off_minute")
        .when(F.col("create_at") > F.col("landed_at"), "future")
        .when(~has_usual_shelf_life(), "bad_expiry")
    )


def feed_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``validated_feed`` in one pass, partitioned into ``verdict=clean`` and ``verdict=quarantined``.

    Returns the quarantined rows with their ``reason``.
    """
    validated = (
        read_table(spark, data_dir, FEED)
        .withColumn("reason", first_validation_error())
        .withColumn(
            "verdict", F.when(all_not_null("reason"), "quarantined").otherwise("clean")
        )
    )
    out_dir = resolve_output_folder(spark, "feed_validate", out_dir)
    with unsorted_writes(spark):
        written = write_result(
            validated, out_dir, "validated_feed", partition_by="verdict"
        )
    return written.filter(F.col("verdict") == "quarantined").drop("verdict")


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three name columns in one pass: nulls, distinct values, lengths and the most frequent value."""
    value, n_rows = F.col("value"), F.col("count")
    counts = (
        read_table(spark, data_dir, FEED)
        .select(
            unpivot_columns(
                "column_name", "value", **{name: name for name in NAME_COLUMNS}
            )
        )
        .groupBy("column_name", "value")
        .count()
    )
    placeholder_counts = create_small_df(
        spark, counts.schema, [(name, None, 0) for name in NAME_COLUMNS]
    )
    most_frequent = F.min(
        F.when(all_not_null(value), F.struct((-n_rows).alias("rank"), value))
    )
    return (
        counts.union(placeholder_counts)
        .groupBy("column_name")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            sum_if(value.isNull(), n_rows).alias("n_null"),
            sum_if(value == "", n_rows).alias("n_empty"),
            F.count(value).alias("n_distinct"),
            F.count_if(all_not_null(value) & (n_rows == 1)).alias("n_single"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zero_if_null(-most_frequent["rank"]).alias("top_rows"),
        )
    )


def name_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report over-length feed names and whether a database would truncate them (losing only spaces) or reject them."""
    is_rejected = exceeds_name_limit("value")
    return find_length_violations(
        read_table(spark, data_dir, FEED), NAME_COLUMNS
    ).select(
        "column_name",
        "value",
        F.length("value").alias("n_chars"),
        "n_rows",
        F.when(is_rejected, "rejected").otherwise("cut").alias("verdict"),
        F.when(~is_rejected, truncate_name("value")).alias("stored_value"),
    )


def fact_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings at different times that share sensor, product and expiry, which a stamped load treats as duplicates."""
    key_columns = ["sensor_serial", "product_name", "product_expire"]
    readings = read_table(spark, data_dir, FEED).filter(
        all_not_null(*key_columns, "create_at")
    )
    encoder = NameEncoder(readings.select(*key_columns))
    collisions = stage(
        encoder.encode(readings.select(*key_columns, "create_at"))
        .groupBy(*key_columns)
        .agg(
            F.count_distinct("create_at").alias("n_times"),
            F.count("*").alias("n_rows"),
            F.min("create_at").alias("first_at"),
            F.max("create_at").alias("last_at"),
        )
        .filter(F.col("n_times") > 1)
    )
    return encoder.decode(collisions, "product_name", "sensor_serial")
