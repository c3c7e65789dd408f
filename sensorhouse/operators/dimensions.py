"""Dimension lookups between names and surrogate ids. Lookups never drop or duplicate rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.columns import all_not_null, unpivot_columns
from sensorhouse.model import DIMENSIONS, PRODUCT, SENSOR, Table
from sensorhouse.operators.bags import union_all
from sensorhouse.operators.joins import skew_aware_join


def unpivot_feed_names(tables: Sequence[Table] = DIMENSIONS) -> Column:
    """Unpivot a feed row into one (``table_name``, ``name``) row per dimension."""
    return unpivot_columns(
        "table_name", "name", **{table.name: table.name_column for table in tables}
    )


def read_dimension_names(
    read_fn: Callable[[Table], DataFrame], tables: Sequence[Table] = DIMENSIONS
) -> DataFrame:
    """Read the dimensions with ``read_fn`` and union them as ``table_name``, ``id`` and ``name``."""
    return union_all(
        read_fn(table)
        .select(F.lit(table.name), table.id_column, table.name_column)
        .toDF("table_name", "id", "name")
        for table in tables
    )


def build_id_lookup(dimension_df: DataFrame, table: Table) -> DataFrame:
    """Map each non-null name in a dimension to its id, using the lowest id for duplicate names."""
    non_null_df = dimension_df.filter(all_not_null(table.name_column))
    return non_null_df.groupBy(table.name_column).agg(
        F.min(table.id_column).alias(table.id_column)
    )


def with_dimension_id(
    df: DataFrame,
    dimension_df: DataFrame,
    table: Table,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a dimension's id, looked up by name. Null or unmatched names yield null."""
    return skew_aware_join(
        df, build_id_lookup(dimension_df, table), table.name_column, keys_from=keys_from
    )


def with_name(
    df: DataFrame,
    dimension_df: DataFrame,
    table: Table,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a dimension's name, looked up by id. Null or unmatched ids yield null."""
    return skew_aware_join(
        df,
        dimension_df.select(table.id_column, table.name_column),
        table.id_column,
        keys_from=keys_from,
    )


def with_dimension_ids(
    readings_df: DataFrame, product_df: DataFrame, sensor_df: DataFrame
) -> DataFrame:
    """Add ``sensor_id`` and ``product_id`` to readings."""
    return with_dimension_id(
        with_dimension_id(readings_df, sensor_df, SENSOR),
        product_df,
        PRODUCT,
        keys_from=readings_df,
    )


def with_department_id(facts_df: DataFrame, sensor_df: DataFrame) -> DataFrame:
    """Add ``department_id`` to facts from the sensor dimension."""
    return skew_aware_join(
        facts_df, sensor_df.select("sensor_id", "department_id"), "sensor_id"
    )


def with_dimension_names(
    facts_df: DataFrame,
    product_df: DataFrame,
    sensor_df: DataFrame,
    department_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``product_name`` and ``sensor_serial`` to facts, plus ``department_name`` if ``department_df`` is given."""
    enriched_df = with_name(facts_df, product_df, PRODUCT)
    if department_df is None:
        return with_name(enriched_df, sensor_df, SENSOR, keys_from=facts_df)
    enriched_df = skew_aware_join(
        enriched_df, sensor_df, "sensor_id", keys_from=facts_df
    )
    return skew_aware_join(enriched_df, department_df, "department_id")
