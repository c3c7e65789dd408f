"""Imputation of missing or invalid feed values from the rest of the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import all_not_null
from sensorhouse.functions.readings import (
    expiry_after,
    has_usual_shelf_life,
    shelf_life,
)
from sensorhouse.functions.times import DAY, to_ticks
from sensorhouse.model import FEED, SHELF_LIFE_DAYS
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.operators.running import with_preceding_aggregates
from sensorhouse.sources.staging import resolve_output_folder, stage
from sensorhouse.sources.tables import read_table, write_result


def modal_shelf_life_days(feed: DataFrame) -> DataFrame:
    """Return each product's most frequent standard shelf life, choosing the shortest on ties."""
    candidates = [
        F.struct(
            (-F.count_if(F.col("life") == F.lit(days * DAY))).alias("rank"),
            F.lit(days).alias("days"),
        )
        for days in SHELF_LIFE_DAYS
    ]
    shelf_lives = feed.filter(all_not_null("product_name")).select(
        "product_name", shelf_life().alias("life")
    )
    return shelf_lives.groupBy("product_name").agg(
        F.least(*candidates)["days"].alias("shelf_days")
    )


def expiry_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feed with missing or implausible expiries recomputed from the product's most frequent shelf life.

    Products with no valid expiry fall back to the shortest shelf life as a safe default. Rows with a null
    timestamp cannot be repaired and are left unchanged. Returns the repaired rows with their old and new expiry.
    """
    feed = read_table(spark, data_dir, FEED)
    needs_repair = all_not_null("create_at") & ~has_usual_shelf_life()
    repaired = (
        skew_aware_join(
            feed.filter(needs_repair),
            stage(modal_shelf_life_days(feed)),
            "product_name",
        )
        .fillna(min(SHELF_LIFE_DAYS), ["shelf_days"])
        .withColumns(
            {
                "old_expire": F.col("product_expire"),
                "product_expire": expiry_after("shelf_days"),
            }
        )
    )
    repaired = stage(repaired)
    full_feed = feed.filter(~needs_repair).unionByName(repaired.select(*FEED.columns))
    out_dir = resolve_output_folder(spark, "expiry_repair", out_dir)
    write_result(full_feed, out_dir, "sensor_feed")
    return repaired.select(
        "sensor_serial",
        "create_at",
        "product_name",
        "old_expire",
        "shelf_days",
        F.col("product_expire").alias("new_expire"),
    )


def fill_missing_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null departments per sensor, falling back to the first department the sensor reports.

    ``basis`` is ``earlier``, ``later`` or ``none``. Timestamp ties resolve to the smallest name.
    Most serials only ever report one department, so only the others need a timeline.
    """
    feed = read_table(spark, data_dir, FEED)
    timestamped = feed.filter(all_not_null("sensor_serial", "create_at"))
    serial_summary = stage(
        timestamped.filter(all_not_null("department_name"))
        .groupBy("sensor_serial", "department_name")
        .agg(F.min("create_at").alias("create_at"))
        .groupBy("sensor_serial")
        .agg(
            F.min(F.struct("create_at", "department_name")).alias("first"),
            (F.count("*") > 1).alias("has_moved"),
        )
    )
    moved_sensor_rows = skew_aware_join(
        timestamped,
        serial_summary.filter("has_moved").select("sensor_serial"),
        "sensor_serial",
        "left_semi",
    )

    rows_to_fill = feed.filter(F.col("department_name").isNull())
    filled = skew_aware_join(rows_to_fill, serial_summary, "sensor_serial")
    filled = skew_aware_join(
        filled,
        stage(_forward_fill_departments(moved_sensor_rows)),
        ["sensor_serial", "create_at"],
        keys_from=rows_to_fill,
    )
    can_fill = all_not_null("first", "create_at")
    basis = (
        F.when(~can_fill, "none")
        .when(F.col("first.create_at") <= F.col("create_at"), "earlier")
        .otherwise("later")
    )
    return filled.select(
        "sensor_serial",
        "create_at",
        "product_name",
        "product_expire",
        F.when(
            can_fill, F.coalesce("latest_department", "first.department_name")
        ).alias("department_name"),
        basis.alias("basis"),
    )


def _forward_fill_departments(readings: DataFrame) -> DataFrame:
    """Return the latest known department as of each serial and timestamp that has a row with a null department."""
    timeline = stage(
        readings.groupBy("sensor_serial", "create_at").agg(
            F.min("department_name").alias("department_name"),
            F.max(F.isnull("department_name")).alias("has_blank"),
        )
    )
    report = F.when(
        all_not_null("department_name"), F.struct("create_at", "department_name")
    )
    timeline = with_preceding_aggregates(
        timeline,
        ["sensor_serial"],
        to_ticks("create_at"),
        {"last_report": (F.max, report)},
    )
    latest_department = F.coalesce("department_name", "last_report.department_name")
    return timeline.filter("has_blank").select(
        "sensor_serial", "create_at", latest_department.alias("latest_department")
    )
