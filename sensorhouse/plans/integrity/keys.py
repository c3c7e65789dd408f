"""Checks for primary key, unique and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import zero_if_null, all_not_null, sum_if
from sensorhouse.model import (
    DATALOG,
    DIMENSIONS,
    READING_LOG,
    READING_STAGED,
    SENSOR,
    SENSOR_STAGED,
    Table,
)
from sensorhouse.operators.bags import union_all
from sensorhouse.operators.constraints import (
    find_foreign_key_violations,
    find_length_violations,
    find_primary_key_violations,
    find_unique_violations,
)
from sensorhouse.operators.running import ID_BLOCKS, with_preceding_aggregates
from sensorhouse.sources.tables import read_table


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate ids in the staged files. An id is ``conflicting`` if its rows differ."""
    violation_type = (
        F.when(F.col("id").isNull(), "null")
        .when(F.col("n_versions") == 1, "repeated")
        .otherwise("conflicting")
    )
    return union_all(
        _with_table_name(
            find_primary_key_violations(
                read_table(spark, data_dir, table), table.id_column
            ),
            table,
        )
        for table in (SENSOR_STAGED, READING_STAGED)
    ).withColumn("problem", violation_type)


def unique_serial_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serials shared by multiple sensors across the stored and staged tables.

    ``n_holders`` counts the distinct ids plus the rows with a null id.
    """
    is_staged = F.col("is_staged")
    all_sensors = union_all(
        read_table(spark, data_dir, table).withColumn(
            "is_staged", F.lit(table is SENSOR_STAGED)
        )
        for table in (SENSOR, SENSOR_STAGED)
    )
    serial_id_counts = (
        all_sensors.filter(all_not_null("sensor_serial"))
        .groupBy("sensor_serial", "sensor_id")
        .agg(F.count("*").alias("n_rows"), F.count_if(is_staged).alias("n_staged"))
    )
    return (
        serial_id_counts.groupBy("sensor_serial")
        .agg(
            (F.count("sensor_id") + sum_if(F.isnull("sensor_id"), "n_rows")).alias(
                "n_holders"
            ),
            F.sort_array(F.collect_list("sensor_id")).alias("sensor_ids"),
            F.sum("n_staged").alias("n_staged_rows"),
            (F.sum("n_rows") > F.sum("n_staged")).alias("is_stored"),
        )
        .filter(F.col("n_holders") > 1)
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in stored or staged rows that are missing from the stored parent table."""
    child_tables = (SENSOR, SENSOR_STAGED, DATALOG, READING_LOG, READING_STAGED)
    return union_all(
        _with_table_name(_find_orphans(spark, data_dir, child), child)
        for child in child_tables
    )


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values and rows that violate each constraint in the warehouse schema.

    All counts are zero for a valid warehouse.
    """
    return union_all(
        violations.select(
            F.lit(table.name).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.count("*").alias("n_values"),
            zero_if_null(F.sum("n_rows")).alias("n_rows"),
        )
        for table in (*DIMENSIONS, DATALOG, READING_LOG)
        for rule, violations in _find_violations(spark, data_dir, table)
    )


def log_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id gaps in ``reading_log``, which indicate failed inserts, with the timestamps before and after each gap."""
    facts = read_table(spark, data_dir, READING_LOG).select("log_id", "create_at")
    previous_row_agg = {"below": (F.max, F.struct("log_id", "create_at"))}
    return (
        with_preceding_aggregates(facts, [], "log_id", previous_row_agg, ID_BLOCKS)
        .filter(F.col("below.log_id") + 1 < F.col("log_id"))
        .select(
            (F.col("below.log_id") + 1).alias("first_missing"),
            (F.col("log_id") - 1).alias("last_missing"),
            F.col("below.create_at").alias("before_at"),
            F.col("create_at").alias("after_at"),
        )
    )


def _find_violations(
    spark: SparkSession, data_dir: str, table: Table
) -> Iterator[tuple[str, DataFrame]]:
    df = read_table(spark, data_dir, table)
    yield "primary key", find_primary_key_violations(
        df.select(table.id_column), table.id_column
    )
    if table.name_column:
        yield "unique", find_unique_violations(df, table.name_column)
        yield "length", find_length_violations(df, [table.name_column])
    if table.parents:
        yield "foreign key", _find_orphans(spark, data_dir, table)


def _find_orphans(spark: SparkSession, data_dir: str, child: Table) -> DataFrame:
    parents = {
        parent.id_column: read_table(spark, data_dir, parent)
        for parent in child.parents
    }
    return find_foreign_key_violations(read_table(spark, data_dir, child), parents)


def _with_table_name(df: DataFrame, table: Table) -> DataFrame:
    return df.select(F.lit(table.name).alias("table_name"), "*")
