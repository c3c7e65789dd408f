"""Bitmaps of the minutes that have readings, packed into one long per hour.

Each key produces at most 24 rows per day regardless of input size, and most of the aggregation
happens before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.columns import truncate_divide, one_bit
from sensorhouse.functions.times import MINUTE, to_ticks


def pack_minutes(readings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a ``minutes`` bitmap per key and ``hour`` index, with bit m set if minute m has a reading."""
    minute = F.col("minute")
    return (
        readings_df.select(*keys, to_ticks("create_at", MINUTE).alias("minute"))
        .groupBy(*keys, truncate_divide(minute, 60).alias("hour"))
        .agg(F.bit_or(one_bit(minute % 60)).alias("minutes"))
    )


def unpack_minutes(packed_df: DataFrame) -> DataFrame:
    """Explode each bitmap into one row per set bit, replacing ``hour`` and ``minutes`` with a ``minute`` index."""
    return (
        packed_df.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(59))))
        .filter(F.bit_get("minutes", "_bit") == 1)
        .withColumn("minute", F.col("hour") * 60 + F.col("_bit"))
        .drop("hour", "minutes", "_bit")
    )
