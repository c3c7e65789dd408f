"""Gap-free row numbers without a global window."""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.operators.gathering import cluster_within_partitions
from sensorhouse.operators.joins import choose_num_partitions
from sensorhouse.sources.staging import stage_with_metrics

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id above them.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def add_row_numbers(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str] = (),
    cluster_by: str | None = None,
) -> NumberedRows:
    """Add consecutive row numbers starting at 1 as ``output_column``, ordered by ``order_by`` if given.

    Rows are numbered within each partition and then staged, so task retries cannot change the numbers.
    Each partition is then offset by the total row count of the preceding partitions. No shuffle is
    needed without ``order_by``.

    ``cluster_by`` names a wide column with repeated values. Rows are clustered by it in the shuffle and
    in the output to improve compression, which does not affect their numbers.
    """

    def maybe_cluster(df: DataFrame) -> DataFrame:
        return cluster_within_partitions(df, cluster_by) if cluster_by else df

    if order_by:
        # The source partition id is a tiebreaker that lets the range partitioner split long runs of equal rows.
        # An explicit partition count stops these highly compressible runs from being coalesced again.
        tagged_df = maybe_cluster(df).withColumn("_source", F.spark_partition_id())
        partitioned_df = tagged_df.repartitionByRange(
            choose_num_partitions(df), *order_by, "_source"
        )
        df = partitioned_df.drop("_source").sortWithinPartitions(*order_by)
    monotonic_id = F.col("_place")
    partition_id = F.shiftright(monotonic_id, _ROW_BITS).cast("int")
    staged_df, metrics = stage_with_metrics(
        maybe_cluster(df.withColumn("_place", F.monotonically_increasing_id())),
        count=F.count("*"),
        last_task=F.max(partition_id),
    )
    row_number = monotonic_id.bitwiseAND(2**_ROW_BITS - 1) + 1
    if metrics["last_task"]:
        partition_sizes = dict(staged_df.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (partition_sizes.get(i, 0) for i in range(metrics["last_task"])), initial=0
        )
        row_number += F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
            partition_id
        ]
    return NumberedRows(
        staged_df.withColumn(output_column, row_number).drop("_place"), metrics["count"]
    )
