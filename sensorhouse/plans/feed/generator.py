"""Synthetic feeds of any size, for load tests and demos.

A plant has departments, each with 5 to 29 sensor slots. Every slot reports once a minute, with a
random product that expires 87 to 89 days later. All values are derived from the seed and the row's
position, so the feed is deterministic across clusters and retries, and nothing is held in memory.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import all_not_null
from sensorhouse.functions.draws import random_below, random_name
from sensorhouse.functions.readings import expiry_after
from sensorhouse.functions.times import HOUR, MINUTE, moment
from sensorhouse.model import (
    DEPARTMENT,
    NAME_LENGTHS,
    PERIOD_END,
    PERIOD_START,
    PRODUCT,
    READING_COLUMNS,
    SENSOR,
    SHELF_LIFE_DAYS,
)
from sensorhouse.operators.dimensions import with_name
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.operators.numbering import add_row_numbers
from sensorhouse.sources.feed import write_slices
from sensorhouse.sources.staging import resolve_output_folder, stage_with_count
from sensorhouse.sources.tables import read_table

# Slots per department (inclusive bounds), and the percentage of slots that reuse a nearby slot's serial.
FEWEST_SLOTS, MOST_SLOTS = 5, 29
DUPLICATE_SERIAL_PERCENT = 2

ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class PlantConfig:
    """Size and random seed of a synthetic plant."""

    departments: int = 100
    products: int = 1000
    seed: int = 0


def generate_sensor_slots(spark: SparkSession, plant: PlantConfig) -> DataFrame:
    """Generate one row per ``slot`` with its department and serial.

    Each serial belongs to one department and occasionally occupies more than one of its slots.
    """
    seed = plant.seed
    department_id = F.col("id")
    position = F.col("place")
    n_slots = FEWEST_SLOTS + random_below(
        MOST_SLOTS - FEWEST_SLOTS + 1, seed, "slots", department_id
    )
    slot = department_id * MOST_SLOTS + position
    is_duplicate = (position > 0) & (
        random_below(100, seed, "repeat", slot) < DUPLICATE_SERIAL_PERCENT
    )
    serial_index = F.when(
        is_duplicate, slot - 1 - random_below(position, seed, "neighbour", slot)
    ).otherwise(slot)
    return (
        spark.range(plant.departments)
        .withColumn("place", F.explode(F.sequence(F.lit(0), n_slots - 1)))
        .select(slot.alias("slot"), department_id, serial_index.alias("owner"))
        .select(
            "slot",
            _name("department_name", department_id, seed),
            _name("sensor_serial", "owner", seed),
        )
    )


def expand_to_minutes(slots: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Expand each slot to one row per ``create_at`` minute from ``start`` to ``end``, inclusive.

    Only one row per slot and hour is shuffled, which distributes even a few slots across the cluster.
    Hours are exploded into minutes after the shuffle.
    """
    if end < start:
        raise ValueError(f"the period ends at {end}, before its start at {start}")
    slots, n_slots = stage_with_count(slots)
    n_rows = n_slots * ((end - start) // MINUTE + 1)
    n_partitions = max(
        ceil(n_rows / ROWS_PER_TASK), slots.sparkSession.sparkContext.defaultParallelism
    )
    hour_end = F.least(F.col("hour") + F.lit(HOUR - MINUTE), moment(end))
    return (
        slots.withColumn(
            "hour", F.explode(F.sequence(moment(start), moment(end), F.lit(HOUR)))
        )
        .repartition(n_partitions, "slot", "hour")
        .withColumn("create_at", F.explode(F.sequence("hour", hour_end, F.lit(MINUTE))))
        .drop("hour")
    )


def generate_readings(
    slot_minutes: DataFrame, products: DataFrame, n_products: int, seed: int
) -> DataFrame:
    """Assign a random expiry and product to each slot and minute. ``products.number`` must run from 1 to ``n_products``."""
    row_key = ("slot", "create_at")
    shelf_days = F.lit(list(SHELF_LIFE_DAYS))[
        random_below(len(SHELF_LIFE_DAYS), seed, "shelf", *row_key).cast("int")
    ]
    product_number = 1 + random_below(max(n_products, 1), seed, "product", *row_key)
    readings = slot_minutes.withColumns(
        {"number": product_number, "product_expire": expiry_after(shelf_days)}
    )
    return skew_aware_join(readings, products, "number").select(*READING_COLUMNS)


def generate_feed(
    spark: SparkSession,
    plant: PlantConfig = PlantConfig(),
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Generate readings for a synthetic plant. The defaults produce about 73 million rows."""
    products = spark.range(1, plant.products + 1).select(
        F.col("id").alias("number"), _name("product_name", "id", plant.seed)
    )
    return generate_readings(
        expand_to_minutes(generate_sensor_slots(spark, plant), start, end),
        products,
        plant.products,
        plant.seed,
    )


def synthetic_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    length: timedelta = HOUR,
    seed: int = 0,
) -> DataFrame:
    """Write a synthetic feed sized to match the stored plant, with one slice per minute.

    It has about as many slots as there are stored sensors and the same number of products, but no
    real names, so it can be shared for load tests. Returns the readings from the written files.
    """
    n_sensors, n_products = (
        read_table(spark, data_dir, table).count() for table in (SENSOR, PRODUCT)
    )
    plant = PlantConfig(
        ceil(2 * n_sensors / (FEWEST_SLOTS + MOST_SLOTS)), n_products, seed
    )
    feed = generate_feed(spark, plant, PERIOD_START, PERIOD_START + length)
    out_dir = resolve_output_folder(spark, "synthetic_feed", out_dir)
    return write_slices(feed, f"{out_dir}/slices", "minute").drop("label")


def synthetic_readings(
    spark: SparkSession, data_dir: str, length: timedelta = HOUR, seed: int = 0
) -> DataFrame:
    """Generate readings for the stored sensors after the feed's period, assuming all of them are active.

    The readings use only stored departments and products, so loading them adds facts but no dimension rows.
    """
    sensor, department, product = (
        read_table(spark, data_dir, table) for table in (SENSOR, DEPARTMENT, PRODUCT)
    )
    slots = sensor.filter(all_not_null("sensor_serial")).withColumnRenamed(
        "sensor_id", "slot"
    )
    slots_with_department = with_name(slots, department, DEPARTMENT)
    product_names = (
        product.select("product_name").filter(all_not_null("product_name")).distinct()
    )
    products, n_products = add_row_numbers(
        product_names, "number", order_by=["product_name"]
    )
    return generate_readings(
        expand_to_minutes(
            slots_with_department, PERIOD_END + MINUTE, PERIOD_END + length
        ),
        products,
        n_products,
        seed,
    )


def _name(column: str, index: Column | str, seed: int) -> Column:
    return random_name(index, NAME_LENGTHS[column], seed, column).alias(column)
