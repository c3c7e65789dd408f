"""A blocked Bloom filter stored as a table, so it can scale beyond a single machine.

Each key sets a few bits within a single 64-bit word. Building therefore takes one aggregation and
probing takes one join, which broadcasts the filter only if it is small enough.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.columns import one_bit, row_hash
from sensorhouse.operators.joins import skew_aware_join

# About 5 bytes per key, including word indexes, with a 0.2% false positive rate.
KEYS_PER_WORD = 3
BITS_PER_KEY = 6


def build_bloom_filter(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Build a filter sized for ``n_rows`` keys and return its non-zero words. Null is treated as a value."""
    n_words = F.lit(n_rows // KEYS_PER_WORD + 1).cast("long")
    filter_df = df.groupBy(_word_index(keys, n_words).alias("word")).agg(
        F.bit_or(_bit_mask(keys)).alias("bits")
    )
    return filter_df.withColumn("n_words", n_words)


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], filter_df: DataFrame, output_column: str
) -> DataFrame:
    """Add a membership flag as ``output_column``, with rare false positives and no false negatives."""
    size_row = filter_df.select("n_words").first()
    hashed_df = df.withColumn(
        "word", _word_index(keys, F.lit(size_row[0] if size_row else 1))
    ).withColumn("wanted", _bit_mask(keys))
    all_bits_set = F.col("bits").bitwiseAND(F.col("wanted")).eqNullSafe(F.col("wanted"))
    return (
        skew_aware_join(hashed_df, filter_df.select("word", "bits"), "word")
        .withColumn(output_column, all_bits_set)
        .drop("word", "wanted", "bits")
    )


def _word_index(keys: Sequence[str], n_words: Column) -> Column:
    return F.pmod(row_hash(keys, "word"), n_words)


def _bit_mask(keys: Sequence[str]) -> Column:
    bit_positions = (
        F.shiftright(row_hash(keys, "bits"), 6 * i).bitwiseAND(63)
        for i in range(BITS_PER_KEY)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), map(one_bit, bit_positions))
