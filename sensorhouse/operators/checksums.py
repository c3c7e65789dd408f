"""Per-group checksums for comparing large tables without shuffling their rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.columns import all_not_null, row_hash
from sensorhouse.operators.joins import skew_aware_join


def checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate of the row count and summed 128-bit row hashes.

    If billions of duplicates overflow a sum, the result is null and so never equals another checksum.
    """
    hashes = [row_hash(columns, salt) for salt in ("first", "second")]
    hash_halves = [
        F.shiftright(F.shiftleft(hash_value, shift), 32)
        for hash_value in hashes
        for shift in (0, 32)
    ]
    aggregates = [F.count("*"), *map(F.try_sum, hash_halves)]
    return F.when(all_not_null(*aggregates), F.array(*aggregates))


def filter_by_buckets(
    df: DataFrame, bucket_expr: Column, buckets_df: DataFrame
) -> DataFrame:
    """Return the rows whose bucket is listed in ``buckets_df``."""
    bucketed_df = df.withColumn("bucket", bucket_expr)
    return skew_aware_join(
        bucketed_df,
        buckets_df.select("bucket"),
        "bucket",
        "left_semi",
        match_nulls=True,
    ).drop("bucket")
