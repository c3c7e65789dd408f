"""Multiset operations for comparing tables that may contain duplicate rows.

Rows are pre-aggregated before the shuffle, so a billion duplicates are shuffled as one row per
task. All comparisons are null-safe.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.columns import truncate_divide
from sensorhouse.operators.joins import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def count_rows_per_side(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Count the rows on each side, as ``n_left`` and ``n_right``, for each distinct value of ``columns``.

    Mostly unique rows do not benefit from pre-aggregation. In that case, pass ``repartition_fn`` to
    shuffle by a subset of ``columns`` instead.
    """
    combined_df = left.select(*columns, F.lit(True).alias("_left")).union(
        right.select(*columns, F.lit(False))
    )
    combined_df = repartition_fn(combined_df) if repartition_fn else combined_df
    is_left = F.col("_left")
    return combined_df.groupBy(*columns).agg(
        F.count_if(is_left).alias("n_left"), F.count_if(~is_left).alias("n_right")
    )


def find_missing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, preserving duplicates."""
    counts_df = count_rows_per_side(left, right, left.columns).filter(
        F.col("n_right") == 0
    )
    return repeat_rows(counts_df, left.columns, F.col("n_left"))


def except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the multiset difference of ``left`` and ``right``, like SQL ``EXCEPT ALL``."""
    return repeat_rows(
        count_rows_per_side(left, right, left.columns),
        left.columns,
        F.col("n_left") - F.col("n_right"),
    )


def repeat_rows(df: DataFrame, columns: Sequence[str], n_copies: Column) -> DataFrame:
    """Select ``columns`` and repeat each row ``n_copies`` times. Large counts are chunked across tasks."""
    counts_df = df.select(*columns, n_copies.alias("_copies"))
    n_copies = F.col("_copies")
    chunk_index = F.col("_portion")
    single_chunk_df = counts_df.filter(n_copies.between(1, COPIES_PER_CHUNK))
    multi_chunk_df = (
        counts_df.filter(n_copies > COPIES_PER_CHUNK)
        .withColumn(
            "_portion",
            F.explode(
                F.sequence(F.lit(0), truncate_divide(n_copies - 1, COPIES_PER_CHUNK))
            ),
        )
        .repartition(get_shuffle_partitions(df), *columns, chunk_index)
        .select(
            *columns,
            F.least(F.lit(COPIES_PER_CHUNK), n_copies - chunk_index * COPIES_PER_CHUNK),
        )
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(True), n_copies.cast("int")))
    return (
        single_chunk_df.union(multi_chunk_df)
        .select(*columns, exploded_copies)
        .select(*columns)
    )
