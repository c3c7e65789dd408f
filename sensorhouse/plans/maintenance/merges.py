"""Upserts and merges that the insert-only loads cannot perform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import all_not_null
from sensorhouse.functions.names import clean_name, is_too_long
from sensorhouse.functions.times import to_ticks
from sensorhouse.model import (
    DEPARTMENT,
    FEED,
    PRODUCT,
    READING_LOG,
    READING_STAGED,
    SENSOR,
)
from sensorhouse.operators.constraints import find_primary_key_violations
from sensorhouse.operators.dimensions import with_dimension_id, with_name
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.plans.loading.dimensions import add_names, append_sensors, unseen
from sensorhouse.sources.staging import resolve_output_folder, stage, stage_with_count
from sensorhouse.sources.tables import collect_distinct_days, read_table, write_result
from sensorhouse.sources.warehouse import ParquetWarehouse


def validate_staged_facts(
    staged: DataFrame, product: DataFrame, sensor: DataFrame
) -> DataFrame:
    """Deduplicate the staged facts and add a rejection ``reason``, which is null for valid rows."""
    deduplicated = stage(staged.distinct())
    conflicts = stage(
        find_primary_key_violations(deduplicated, "log_id").select(
            F.col("id").alias("log_id"), "n_versions"
        )
    )
    joined = skew_aware_join(deduplicated, conflicts, "log_id")
    reasons = [
        F.when(F.isnull("log_id"), "log_id missing"),
        F.when(all_not_null("n_versions"), "log_id conflicting"),
    ]
    for key, dimension in (("product_id", product), ("sensor_id", sensor)):
        joined = skew_aware_join(
            joined,
            dimension.select(key, F.lit(True).alias(f"has_{key}")),
            key,
            keys_from=deduplicated,
        )
        reasons.append(
            F.when(all_not_null(key) & F.isnull(f"has_{key}"), f"{key} unknown")
        )
    return joined.select(*deduplicated.columns, F.coalesce(*reasons).alias("reason"))


def staged_readings_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staged facts into a copy of ``reading_log`` by id.

    Rows that violate a key constraint are written to ``rejected_readings`` with the reason before the
    merge. Only affected day partitions are rewritten. Returns the merged table, each row marked
    ``inserted``, ``updated`` or ``unchanged``.
    """
    out_dir = resolve_output_folder(spark, "staged_readings_merge", out_dir)
    warehouse = ParquetWarehouse.copy_of(spark, data_dir, out_dir, [READING_LOG])
    validated = stage(
        validate_staged_facts(
            *(
                read_table(spark, data_dir, table)
                for table in (READING_STAGED, PRODUCT, SENSOR)
            )
        )
    )
    write_result(validated.filter(all_not_null("reason")), out_dir, "rejected_readings")

    target = warehouse.read(READING_LOG)
    accepted = validated.filter(F.isnull("reason")).drop("reason")
    values = F.struct(*READING_LOG.value_columns)
    # Semi-join first to avoid shuffling the target table when the staged file is small.
    matched = target.join(accepted, "log_id", "left_semi").select(
        "log_id", values.alias("old")
    )
    action = F.when(F.isnull("old"), "inserted").otherwise("updated").alias("action")
    changes = accepted.join(matched, "log_id", "left").filter(
        ~values.eqNullSafe(F.col("old"))
    )
    changes = stage(changes.select(*READING_LOG.columns, "old", action))
    # An update can move a fact to another day, which affects both the old and the new partition.
    affected_timestamps = changes.select("create_at").union(
        changes.filter(all_not_null("old")).select("old.create_at")
    )
    if days := collect_distinct_days(affected_timestamps, "create_at"):
        unchanged = warehouse.read_days(READING_LOG, days).join(
            changes, "log_id", "left_anti"
        )
        warehouse.replace(
            READING_LOG, unchanged.unionByName(changes.drop("old", "action")), days
        )
    merged = warehouse.read(READING_LOG).join(
        changes.select("log_id", "action"), "log_id", "left"
    )
    return merged.fillna("unchanged", ["action"])


def get_current_departments(feed: DataFrame) -> DataFrame:
    """Return the department of each serial's latest reading, breaking ties by latest ``landed_at``, then smallest name."""
    pair_columns = ["sensor_serial", "department_name"]
    valid_readings = feed.filter(
        all_not_null(*pair_columns, "create_at")
        & ~is_too_long(pair_columns[0])
        & ~is_too_long(pair_columns[1])
    )
    sort_key = F.struct(
        (-to_ticks("create_at")).alias("read"),
        (-to_ticks("landed_at")).alias("landed"),
        "department_name",
    )
    return valid_readings.groupBy("sensor_serial").agg(
        F.min(sort_key)["department_name"].alias("department_name")
    )


def sensor_department_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each sensor's department from its latest reading, and insert new sensors.

    Existing sensors keep their id. Returns every sensor after the upsert with its old and new
    department, marked ``inserted``, ``updated`` or ``unchanged``.
    """
    out_dir = resolve_output_folder(spark, "sensor_department_upsert", out_dir)
    warehouse = ParquetWarehouse.copy_of(spark, data_dir, out_dir, (DEPARTMENT, SENSOR))
    assignments = stage(get_current_departments(read_table(spark, data_dir, FEED)))
    sensor = stage(warehouse.read(SENSOR))
    sensors_before = with_name(sensor, warehouse.read(DEPARTMENT), DEPARTMENT).select(
        "sensor_id", "sensor_serial", F.col("department_name").alias("old_department")
    )

    add_names(assignments.select("department_name").distinct(), warehouse, DEPARTMENT)
    department = warehouse.read(DEPARTMENT)
    department_changed = ~F.col("old_department").eqNullSafe(F.col("department_name"))
    updates = skew_aware_join(
        sensors_before, assignments, "sensor_serial", "inner", keys_from=sensor
    ).filter(department_changed)
    updates, n_updates = stage_with_count(
        with_dimension_id(
            updates, department, DEPARTMENT, keys_from=assignments
        ).select(*SENSOR.columns)
    )
    if n_updates:
        warehouse.replace(
            SENSOR, sensor.join(updates, "sensor_id", "left_anti").unionByName(updates)
        )
    append_sensors(unseen(assignments, warehouse, SENSOR), warehouse)

    sensors_after = with_name(warehouse.read(SENSOR), department, DEPARTMENT)
    sensors_before = sensors_before.select(
        F.col("sensor_id").alias("stored_id"), "old_department"
    )
    action = (
        F.when(F.isnull("stored_id"), "inserted")
        .when(department_changed, "updated")
        .otherwise("unchanged")
    )
    return sensors_after.join(
        sensors_before, F.col("sensor_id") == F.col("stored_id"), "left"
    ).select(
        "sensor_id",
        "stored_id",
        "sensor_serial",
        "old_department",
        "department_name",
        action.alias("action"),
    )


def choose_survivors(product: DataFrame) -> DataFrame:
    """Map each ``product_id`` to its ``clean_name`` and ``survivor_id``, the lowest id sharing that name."""
    cleaned = product.select(
        "product_id", clean_name("product_name").alias("clean_name")
    )
    min_ids = cleaned.groupBy("clean_name").agg(
        F.min("product_id").alias("survivor_id")
    )
    survivor_id = F.coalesce("survivor_id", "product_id").alias("survivor_id")
    return skew_aware_join(cleaned, min_ids, "clean_name").select(
        "product_id", survivor_id, "clean_name"
    )


def product_merge_variants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate products whose names differ only in case or surrounding whitespace, and remap their facts.

    Affected fact partitions are rewritten first, so no fact ever references a deleted product.
    Returns each original product with its survivor and its fact counts before and after the merge.
    """
    out_dir = resolve_output_folder(spark, "product_merge_variants", out_dir)
    warehouse = ParquetWarehouse.copy_of(
        spark, data_dir, out_dir, (PRODUCT, READING_LOG)
    )
    facts = warehouse.read(READING_LOG)
    counts_before = stage(
        facts.groupBy("product_id").agg(F.count("*").alias("facts_before"))
    )
    products = stage(choose_survivors(warehouse.read(PRODUCT)))
    is_survivor = F.col("product_id") == F.col("survivor_id")

    id_mapping = stage(products.filter(~is_survivor).drop("clean_name"))
    if days := collect_distinct_days(
        skew_aware_join(facts, id_mapping, "product_id", "left_semi"), "create_at"
    ):
        facts_to_rewrite = skew_aware_join(
            warehouse.read_days(READING_LOG, days), id_mapping, "product_id"
        )
        warehouse.replace(
            READING_LOG,
            facts_to_rewrite.withColumn(
                "product_id", F.coalesce("survivor_id", "product_id")
            ),
            days,
        )
    warehouse.replace(
        PRODUCT,
        products.filter(is_survivor).withColumnRenamed("clean_name", "product_name"),
    )

    counts_after = (
        warehouse.read(READING_LOG)
        .groupBy("product_id")
        .agg(F.count("*").alias("facts_after"))
    )
    summary = products.join(counts_before, "product_id", "left").join(
        counts_after, "product_id", "left"
    )
    return summary.fillna(0, ["facts_before", "facts_after"])
