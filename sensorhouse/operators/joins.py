"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.columns import all_of
from sensorhouse.session import get_setting_bytes

SAMPLE_FRACTION = 0.02

_BYTES_PER_TASK = 2**18


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, usually an overestimate after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= get_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or fewer if ``df`` is small."""
    return min(
        get_shuffle_partitions(df), estimate_size_bytes(df) // _BYTES_PER_TASK + 1
    )


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], count_column: str | None = None
) -> Column | None:
    """Return a predicate for keys that would each fill over half a shuffle partition, or None if none would.

    Key frequencies are sampled unless ``df`` already has counts in ``count_column``. Hot keys are
    identified by hash, and number fewer than twice the shuffle partition count. Callers only use
    them to balance load, so a missed key never affects correctness.
    """
    n_partitions = get_shuffle_partitions(df)
    key_hash = F.xxhash64(*keys)
    weighted_df = df.select(
        key_hash.alias("key"),
        (F.col(count_column) if count_column else F.lit(1)).alias("n"),
    )
    counts_df = (
        (weighted_df if count_column else weighted_df.sample(SAMPLE_FRACTION, seed=0))
        .groupBy("key")
        .agg(F.sum("n"))
    )
    top_key_counts = (
        counts_df.toDF("key", "count")
        .orderBy(F.desc("count"))
        .limit(16 * n_partitions)
        .collect()
    )
    total = sum(count for _, count in top_key_counts)
    hot_keys = [
        key
        for key, count in top_key_counts
        if count > 1 and 2 * n_partitions * count > total
    ]
    return key_hash.isin(hot_keys) if hot_keys else None


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    keys_from: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup_df`` that has few rows per key.

    If ``lookup_df`` is within the broadcast threshold, it is broadcast and ``df`` is not shuffled. Otherwise
    both sides are shuffled and hot keys are salted by input partition id, which is stable across task
    retries. Only the hot keys' rows in ``lookup_df`` are replicated for every salt.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Hot key detection costs an extra scan
    of ``df``. To avoid it, pass ``keys_from``, a cheaper DataFrame with the same keys, or
    ``key_counts``, a DataFrame with precomputed counts in ``n_rows``.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched_keys := [
        key for key in join_keys if left_types[key] != right_types[key]
    ]:
        raise TypeError(
            f"{mismatched_keys} must have the same type on both sides, or equal keys would hash apart"
        )
    should_broadcast = can_broadcast(lookup_df)
    if should_broadcast:
        is_hot_key = None
    elif key_counts is not None:
        is_hot_key = detect_hot_keys(key_counts, join_keys, "n_rows")
    else:
        is_hot_key = detect_hot_keys(df if keys_from is None else keys_from, join_keys)
    if is_hot_key is not None:
        n_salts = 4 * get_shuffle_partitions(df)
        df = df.withColumn(
            "_salt", F.when(is_hot_key, F.spark_partition_id() % n_salts).otherwise(0)
        )
        lookup_df = lookup_df.withColumn(
            "_salt",
            F.explode(
                F.sequence(F.lit(0), F.when(is_hot_key, n_salts - 1).otherwise(0))
            ),
        )
        join_keys.append("_salt")

    right_key_aliases = {key: f"_their_{key}" for key in join_keys}
    lookup_df = lookup_df.withColumnsRenamed(right_key_aliases)
    join_conditions = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if match_nulls
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_key_aliases.items()
    ]
    if should_broadcast:
        lookup_df = F.broadcast(lookup_df)
    elif how == "inner" and can_broadcast(df):
        # Force a sort-merge join, or Spark would broadcast df using a size estimate that ignores explode fan-out.
        lookup_df = lookup_df.hint("merge")
    joined_df = df.join(lookup_df, all_of(*join_conditions), how)
    return joined_df.drop("_salt", *right_key_aliases.values())
