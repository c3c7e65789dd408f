"""Exposure analysis: products that passed a sensor shortly after an expired product."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import (
    truncate_divide,
    holds,
    zero_if_null,
    all_not_null,
)
from sensorhouse.functions.readings import is_expired
from sensorhouse.functions.times import MICROSECOND, MINUTE, from_ticks, to_ticks
from sensorhouse.model import FEED
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.operators.running import with_preceding_aggregates
from sensorhouse.sources.staging import stage
from sensorhouse.sources.tables import read_table

_BLOCK_KEY = ["sensor_serial", "block"]
_PRODUCT_KEY = [*_BLOCK_KEY, "product_name"]

# Split skewed blocks into sub-blocks of 2**15 microseconds, each small enough to sort in one task.
_SUB_BLOCK_BITS = (15,)

# Sentinel offset for the initial counts. It sorts before the first incident in a block.
_START_OFFSET = -1


def count_exposure(feed_df: DataFrame, horizon: timedelta = 30 * MINUTE) -> DataFrame:
    """Count other products' rows at the same sensor within ``horizon`` after each distinct expired reading.

    A sweep line avoids a range join between incidents (expired readings) and exposed rows. Time is bucketed
    into blocks of one horizon. As an incident's ``offset`` in its block increases, that block's rows leave the
    horizon at their offset and the next block's rows enter at theirs, so running sums by offset give all counts.
    """
    horizon_micros = horizon // MICROSECOND
    points_df = stage(_points_near_incidents(feed_df, horizon_micros))
    row_events_df = _build_row_events(points_df)
    total_counts_df = _compute_running_counts(
        row_events_df.unionByName(
            _build_product_events(points_df), allowMissingColumns=True
        ),
        _BLOCK_KEY,
        "n_rows",
        "n_products",
    )
    product_counts_df = _compute_running_counts(
        row_events_df, _PRODUCT_KEY, "n_rows"
    ).withColumnRenamed("n_rows", "n_own")

    incidents_df = (
        points_df.filter("is_incident")
        .drop("n_rows")
        .join(product_counts_df, [*_PRODUCT_KEY, "offset"])
    )
    incidents_df = skew_aware_join(
        incidents_df, total_counts_df, [*_BLOCK_KEY, "offset"], keys_from=points_df
    )
    incidents_df = skew_aware_join(
        incidents_df,
        _build_lookahead(points_df),
        [*_BLOCK_KEY, "at"],
        keys_from=points_df,
    )
    n_exposed = F.col("n_rows") - F.col("n_own")
    next_is_same_product = F.col("next.only_product") == F.col("product_name")
    first_exposed_at = F.when(next_is_same_product, F.col("next_change")).otherwise(
        F.col("next.at")
    )
    return incidents_df.select(
        "sensor_serial",
        from_ticks("at").alias("create_at"),
        "product_name",
        n_exposed.alias("n_exposed"),
        (F.col("n_products") - F.least("n_own", F.lit(1))).alias("n_products"),
        F.when(n_exposed > 0, from_ticks(first_exposed_at)).alias("first_exposed_at"),
    )


def expired_product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading of an expired product, count the other products at that sensor in the next 30 minutes."""
    return count_exposure(read_table(spark, data_dir, FEED))


def _points_near_incidents(feed_df: DataFrame, horizon_micros: int) -> DataFrame:
    """Count rows per product and timestamp, assigned to their own and the previous block if it has an incident."""
    readings_df = feed_df.filter(
        all_not_null("sensor_serial", "product_name", "create_at")
    ).withColumn("at", to_ticks("create_at"))
    reading_block = truncate_divide("at", horizon_micros)
    incident_blocks_df = stage(
        readings_df.filter(is_expired())
        .select("sensor_serial", reading_block.alias("block"))
        .distinct()
    )
    exploded_df = readings_df.withColumn(
        "block", F.explode(F.array(reading_block, reading_block - 1))
    )
    return (
        skew_aware_join(exploded_df, incident_blocks_df, _BLOCK_KEY, "left_semi")
        .groupBy(*_BLOCK_KEY, "product_name", "at")
        .agg(
            F.count("*").alias("n_rows"),
            F.max(is_expired() & (F.col("block") == reading_block)).alias(
                "is_incident"
            ),
        )
        .withColumns(
            {
                "offset": F.col("at") % horizon_micros,
                "enters": F.col("block") != reading_block,
            }
        )
    )


def _event_struct(offset: Column, count_column: str, delta: Column) -> Column:
    return F.struct(
        offset.cast("long").alias("offset"), delta.cast("long").alias(count_column)
    )


def _build_row_events(points_df: DataFrame) -> DataFrame:
    n_rows, enters = F.col("n_rows"), F.col("enters")
    start_event = _event_struct(
        F.lit(_START_OFFSET), "n_rows", F.when(enters, 0).otherwise(n_rows)
    )
    offset_event = _event_struct(
        F.col("offset"), "n_rows", F.when(enters, n_rows).otherwise(-n_rows)
    )
    return points_df.select(*_PRODUCT_KEY, F.inline(F.array(start_event, offset_event)))


def _build_product_events(points_df: DataFrame) -> DataFrame:
    """Build product count deltas. A product is excluded only after its last row leaves and before its first enters."""
    last_exit = F.col("left")
    first_entry = F.col("entered")
    bounds_df = points_df.groupBy(*_PRODUCT_KEY).agg(
        F.max(F.when(F.col("enters"), _START_OFFSET).otherwise(F.col("offset"))).alias(
            "left"
        ),
        F.min(F.when(F.col("enters"), F.col("offset"))).alias("entered"),
    )
    has_gap = (~holds(first_entry <= last_exit)).cast("int")
    deltas = (
        (F.lit(_START_OFFSET), F.lit(1)),
        (last_exit, -has_gap),
        (first_entry, has_gap),
    )
    events = F.array(
        *(_event_struct(offset, "n_products", delta) for offset, delta in deltas)
    )
    return bounds_df.select(*_PRODUCT_KEY, F.inline(events)).filter(
        all_not_null("offset")
    )


def _compute_running_counts(
    events_df: DataFrame, keys: list[str], *count_columns: str
) -> DataFrame:
    """Return running sums of the deltas in ``count_columns`` per key, up to and including each ``offset``."""
    deltas_df = stage(
        events_df.groupBy(*keys, "offset").agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in count_columns)
        )
    )
    aggregates = {f"{name}_before": (F.sum, name) for name in count_columns}
    running_df = with_preceding_aggregates(
        deltas_df, keys, "offset", aggregates, _SUB_BLOCK_BITS, mostly_small=True
    )
    return running_df.select(
        *keys,
        "offset",
        *(
            (F.col(name) + zero_if_null(f"{name}_before")).alias(name)
            for name in count_columns
        ),
    )


def _build_lookahead(points_df: DataFrame) -> DataFrame:
    """For each timestamp, find the ``next`` one, its sole product if any, and the first later one with another product."""

    def with_following_min(df: DataFrame, name: str, value: Column) -> DataFrame:
        aggregates = {name: (F.min, value)}
        return with_preceding_aggregates(
            stage(df),
            _BLOCK_KEY,
            -F.col("at"),
            aggregates,
            _SUB_BLOCK_BITS,
            mostly_small=True,
        )

    only_product = F.when(F.count("*") == 1, F.min("product_name")).alias(
        "only_product"
    )
    timestamps_df = with_following_min(
        points_df.groupBy(*_BLOCK_KEY, "at").agg(only_product),
        "next",
        F.struct("at", "only_product"),
    )
    changes_at = F.when(
        ~holds(F.col("next.only_product") == F.col("only_product")), F.col("next.at")
    )
    return with_following_min(timestamps_df, "next_change", changes_at).drop(
        "only_product"
    )
