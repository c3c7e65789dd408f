"""Database-style constraint checks that return the violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.columns import any_of, all_not_null, unpivot_columns
from sensorhouse.functions.names import is_too_long
from sensorhouse.operators.bags import union_all


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate ``id`` with its total (``n_rows``) and distinct (``n_versions``) row counts."""
    versions_df = df.groupBy(*df.columns).count()
    return (
        versions_df.groupBy(F.col(key).alias("id"))
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(F.col("id").isNull() | (F.col("n_rows") > 1))
    )


def find_unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicate ``value`` with its count, ``n_rows``. Nulls are ignored."""
    counts_df = (
        df.filter(all_not_null(column))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("n_rows"))
    )
    return counts_df.filter(F.col("n_rows") > 1)


def find_foreign_key_violations(
    df: DataFrame, parents: dict[str, DataFrame]
) -> DataFrame:
    """Return orphaned foreign keys as ``column_name``, ``missing_id`` and ``n_rows``. Nulls are ignored.

    ``parents`` maps each foreign key column of ``df`` to the parent table, whose key has the same name.
    All columns are counted in one pass, and only distinct values are joined.
    """
    foreign_keys_df = (
        df.select(
            unpivot_columns(
                "column_name", "missing_id", **{column: column for column in parents}
            )
        )
        .filter(all_not_null("missing_id"))
        .groupBy("column_name", "missing_id")
        .agg(F.count("*").alias("n_rows"))
    )
    parent_keys_df = union_all(
        [
            parent_df.select(
                F.lit(column).alias("column_name"), F.col(column).alias("missing_id")
            )
            for column, parent_df in parents.items()
        ]
    )
    return foreign_keys_df.join(
        parent_keys_df, ["column_name", "missing_id"], "left_anti"
    )


def find_length_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``column_name`` and ``value`` exceeding the maximum name length, with its count, ``n_rows``."""
    return (
        df.filter(any_of(*map(is_too_long, columns)))
        .select(
            unpivot_columns(
                "column_name", "value", **{column: column for column in columns}
            )
        )
        .filter(is_too_long("value"))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )
