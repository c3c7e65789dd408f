"""Shelf-life and ingestion-delay expressions derived from a feed row's timestamps."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorhouse.functions.columns import as_column, holds
from sensorhouse.functions.times import DAY
from sensorhouse.model import SHELF_LIFE_DAYS


def shelf_life() -> Column:
    return F.col("product_expire") - F.col("create_at")


def has_usual_shelf_life() -> Column:
    """Check whether the product expires exactly 87, 88 or 89 days after the reading; false if unknown."""
    return holds(shelf_life().isin([days * DAY for days in SHELF_LIFE_DAYS]))


def expiry_after(days: Column | str) -> Column:
    """Add whole days to the reading's event time, preserving the time of day."""
    return F.col("create_at") + F.lit(DAY) * as_column(days)


def is_expired() -> Column:
    """Check whether the product had already expired at the time of the reading; false if unknown."""
    return holds(F.col("product_expire") <= F.col("create_at"))


def ingestion_delay() -> Column:
    """Return the interval between the reading's event time and its arrival in the landing directory."""
    return F.col("landed_at") - F.col("create_at")


def is_plausible_time() -> Column:
    """Check whether the event time is at or before the arrival time; false if either is null."""
    return holds(F.col("create_at") <= F.col("landed_at"))


def landed_within(max_delay: timedelta) -> Column:
    """Check whether the ingestion delay is between zero and ``max_delay``, inclusive."""
    return is_plausible_time() & (ingestion_delay() <= F.lit(max_delay))
