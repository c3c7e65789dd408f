"""Running sums, minimums and maximums over groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.functions.columns import as_column
from sensorhouse.operators.joins import detect_hot_keys

Aggregate = Callable[[Column | str], Column]

# A block of 2**32 microseconds spans just over an hour, giving about 7,000 blocks per year.
HOURLY_BLOCKS = (32,)

# Three levels of blocks keep every window over 64-bit ids below 2**18 rows.
ID_BLOCKS = (12, 16, 18)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    aggregations: Mapping[str, tuple[Aggregate, Column | str]],
    block_bits: Sequence[int] = HOURLY_BLOCKS,
    mostly_small: bool = False,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key. The first row of a key gets null.

    ``aggregations`` maps each output column to a function (``F.sum``, ``F.min`` or ``F.max``) and its
    input. ``order_by`` must be a non-null long that is unique within each key.

    A plain window would sort all of a key's rows in one task. Instead, the ``order_by`` range is split
    into blocks of ``2**block_bits[0]``. Each block is a separate window partition, seeded with a carry-in
    row that aggregates all preceding blocks. Carry-in values are computed recursively with the remaining
    ``block_bits``. Set ``mostly_small`` if nearly all keys have few rows: only hot keys found by sampling
    are then split, which avoids carry-in rows for the rest.

    ``df`` is read twice, so stage it if it is expensive to compute.
    """
    should_split = detect_hot_keys(df, keys) if mostly_small else F.lit(True)
    df = df.withColumns(
        {
            "_order": as_column(order_by),
            **{name: as_column(value) for name, (_, value) in aggregations.items()},
        }
    )
    window = Window.partitionBy(*keys).orderBy("_order")
    if block_bits and should_split is not None:
        df = df.withColumn(
            "_block", F.when(should_split, F.shiftright("_order", block_bits[0]))
        )
        block_totals_df = (
            df.filter(F.col("_block").isNotNull())
            .groupBy(*keys, "_block")
            .agg(
                *(
                    agg_fn(name).alias(name)
                    for name, (agg_fn, _) in aggregations.items()
                )
            )
            .withColumnRenamed("_block", "_total_of")
        )
        block_aggregations = {
            name: (agg_fn, name) for name, (agg_fn, _) in aggregations.items()
        }
        carry_in_df = with_preceding_aggregates(
            block_totals_df, keys, "_total_of", block_aggregations, block_bits[1:]
        )
        # Carry-in rows have a null _order, so they sort first within their block.
        df = df.unionByName(
            carry_in_df.withColumnRenamed("_total_of", "_block"),
            allowMissingColumns=True,
        )
        window = Window.partitionBy(*keys, "_block").orderBy("_order")

    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumns(
        {
            name: agg_fn(name).over(preceding_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return df.filter(F.col("_order").isNotNull()).drop("_order", "_block")
