"""Deterministic pseudorandom values.

``rand(seed)`` depends on partitioning, so a retried task can produce different values. These
expressions hash the seed, a salt and the row's key columns, so they are always reproducible.
"""

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorhouse.functions.columns import as_column

# The digits conv() uses for base 26; twelve of them fit in a long.
_BASE_26_DIGITS = "0123456789ABCDEFGHIJKLMNOP"
_LETTERS_PER_CHUNK = 12
_CHUNK_CARDINALITY = 26**_LETTERS_PER_CHUNK


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return 64 pseudorandom bits. Different salts produce independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def random_below(
    bound: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a uniformly distributed integer from 0 to ``bound - 1``."""
    return F.pmod(random_bits(seed, salt, *keys), F.lit(bound))


def random_name(index: Column | str, length: int, seed: int, salt: str) -> Column:
    """Generate a name of ``length`` letters a-z, unique for each ``index`` from 0 to 26**8 - 1.

    The last eight letters encode the permuted index, which guarantees uniqueness without a
    collision check. All other letters are random.
    """
    suffix_len = 8
    if length < suffix_len:
        raise ValueError(f"a name needs at least {suffix_len} letters, not {length}")
    index = as_column(index).cast("long")
    # A multiplier coprime to 26 permutes the integers modulo any power of 26.
    permuted = (
        index * 40_000_003 + random_below(26**suffix_len, seed, salt)
    ) % 26**suffix_len
    chunks = [
        _encode_base26(
            random_below(_CHUNK_CARDINALITY, seed, salt, index, F.lit(start)),
            _LETTERS_PER_CHUNK,
        )
        for start in range(0, length - suffix_len, _LETTERS_PER_CHUNK)
    ]
    return F.concat(
        F.substring(F.concat(F.lit(""), *chunks), 1, length - suffix_len),
        _encode_base26(permuted, suffix_len),
    )


def _encode_base26(number: Column, length: int) -> Column:
    digits = F.lpad(F.conv(number.cast("string"), 10, 26), length, "0")
    return F.translate(digits, _BASE_26_DIGITS, ascii_lowercase)
