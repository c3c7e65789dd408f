"""General-purpose column expressions shared across jobs."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(*conditions: Column) -> Column:
    return reduce(and_, conditions)


def any_of(*conditions: Column) -> Column:
    return reduce(or_, conditions)


def all_not_null(*columns: Column | str) -> Column:
    """Return true where none of the columns is null."""
    return all_of(*(as_column(column).isNotNull() for column in columns))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return zero_if_null(F.sum(F.when(condition, as_column(value))))


def truncate_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero; ``/`` would cast to double."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def floor_divide(dividend: Column | str, divisor: int) -> Column:
    """Return the exact integer quotient, rounded toward negative infinity."""
    dividend = as_column(dividend)
    return truncate_divide(dividend, divisor) - (dividend % divisor < 0).cast("long")


def row_hash(columns: Sequence[str], salt: str) -> Column:
    """Return a 64-bit hash of the columns. Different salts produce independent hashes."""
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the null mask.
    null_mask = sum(
        F.isnull(column).cast("int") * 2**i for i, column in enumerate(columns)
    )
    return F.xxhash64(F.lit(salt), null_mask, *columns)


def one_bit(place: Column) -> Column:
    """Return a long bitmask with only bit ``place`` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def value_at_max(weight: Column | str, value: str) -> Column:
    """Aggregate to the ``value`` of the row with the highest ``weight``, breaking ties by smallest value."""
    return F.min(F.struct((-as_column(weight)).alias("rank"), value))[value]


def unpivot_columns(label: str, value: str, **columns: Column | str) -> Column:
    """Unpivot the columns into one (``label``, ``value``) row each, including nulls."""
    pairs = [
        F.struct(F.lit(name).alias(label), as_column(column).alias(value))
        for name, column in columns.items()
    ]
    return F.inline(F.array(*pairs))
