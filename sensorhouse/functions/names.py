"""Validate and normalize department names, sensor serials and product names. Lengths are in code points."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorhouse.functions.columns import any_of, holds
from sensorhouse.model import NAME_COLUMNS, MAX_NAME_LENGTH


def is_too_long(name: Column | str) -> Column:
    """Check whether a name exceeds the warehouse's length limit; false for null."""
    # Checking the byte length first is O(1) and avoids counting characters for nearly all names.
    return holds(
        (F.octet_length(name) > MAX_NAME_LENGTH) & (F.length(name) > MAX_NAME_LENGTH)
    )


def has_long_name() -> Column:
    """Check whether any of a feed row's three name columns exceeds the length limit."""
    return any_of(*map(is_too_long, NAME_COLUMNS))


def exceeds_name_limit(name: Column | str) -> Column:
    """Check whether a VARCHAR column would reject the name. Excess trailing spaces are accepted and truncated."""
    return is_too_long(F.rtrim(name))


def truncate_name(name: Column | str) -> Column:
    return F.substring(name, 1, MAX_NAME_LENGTH)


def is_lowercase_alpha(name: Column | str, min_length: int, max_length: int) -> Column:
    """Check whether a name consists only of ``min_length`` to ``max_length`` letters a-z; false for null."""
    return holds(F.rlike(name, F.lit(rf"\A[a-z]{{{min_length},{max_length}}}\z")))


def clean_name(name: Column | str) -> Column:
    """Trim surrounding spaces and tabs and lowercase A-Z, leaving other characters unchanged."""
    return F.translate(F.btrim(name, F.lit(" \t")), ascii_uppercase, ascii_lowercase)
