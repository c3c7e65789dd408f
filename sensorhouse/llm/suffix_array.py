"""Build a distributed suffix array and its longest-common-prefix (LCP) intervals using only built-in functions.

The input has one row per ``symbol`` (a long) at a ``position`` in a ``sequence``. Consecutive positions
form a string of ``size`` symbols, and ``length`` is the length of the suffix starting at that row.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.operators.bags import union_all
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.sources.staging import stage, stage_with_metrics


class RankedSuffixes(NamedTuple):
    """Suffixes with prefix ranks, where ``ranks[k]`` orders them by their first ``2**k`` symbols.

    Each suffix has as many ranks as are needed to determine its order, so sorting the rows by
    ``ranks`` yields the suffix array.
    """

    rows: DataFrame
    n_doublings: int


def rank_suffixes(symbols: DataFrame) -> RankedSuffixes:
    """Rank suffixes by prefix doubling (Manber and Myers, 1993) until no more ties can be broken.

    Only distinct rank pairs are sorted, so even a prefix shared by a third of all suffixes adds one row
    to the sort. A string exits the loop once the prefix length covers it or its sequence has no
    unresolved ties, so a few long repeats do not force extra iterations on all other strings.
    """
    suffixes = symbols.select(
        "sequence", "position", "length", "size", F.col("symbol").alias("rank")
    )
    suffixes = suffixes.withColumn("ranks", F.array("rank"))
    position_window = Window.partitionBy("sequence").orderBy("position")
    sequence_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    resolved: list[DataFrame] = []
    while True:
        prefix_length = 2 ** len(resolved)
        exceeds_prefix = F.col("length") > prefix_length
        is_tied = exceeds_prefix & (F.col("n_rows") > 1) if resolved else exceeds_prefix
        is_active = (F.col("size") > prefix_length) & F.bool_or(is_tied).over(
            sequence_window
        )
        rank_pair = F.struct(
            "rank",
            F.when(
                exceeds_prefix, F.lead("rank", prefix_length).over(position_window)
            ).alias("following"),
        )
        suffixes = suffixes.withColumns({"pair": rank_pair, "stays": is_active}).drop(
            "rank", "n_rows"
        )
        suffixes, metrics = stage_with_metrics(suffixes, staying=F.count_if("stays"))
        resolved.append(
            suffixes.filter(~F.col("stays")).select(
                "sequence", "position", "length", "ranks"
            )
        )
        if not metrics["staying"]:
            return RankedSuffixes(
                stage(union_all(resolved).hint("rebalance")), len(resolved) - 1
            )
        suffixes = suffixes.filter("stays")
        sorted_pairs = (
            suffixes.groupBy("pair").agg(F.count("*").alias("n_rows")).orderBy("pair")
        )
        sorted_pairs = stage(
            sorted_pairs.withColumn("rank", F.monotonically_increasing_id())
        )
        suffixes = skew_aware_join(
            suffixes, sorted_pairs, "pair", key_counts=sorted_pairs
        )
        suffixes = suffixes.withColumn(
            "ranks",
            F.when(exceeds_prefix, F.array_append("ranks", suffixes.rank)).otherwise(
                suffixes.ranks
            ),
        )


def find_deepest_lcp_intervals(suffixes: RankedSuffixes) -> DataFrame:
    """Find, for each ``suffix``, the deepest LCP interval in which it is not the earliest member.

    An interval of depth ``lcp`` contains the suffixes that share their first ``lcp`` symbols, and ``source``
    is the earliest of them by sequence and position. ``lcp`` is therefore the length of the suffix's longest
    previous factor. If its first symbol has not occurred before, ``lcp`` is 0 and ``source`` is null.

    Intervals are nested: the ranks from doubling step ``k`` split an interval into those ``2**k`` deeper.
    Each suffix descends with a halving step size, skipping any step that would make it the earliest
    member. The earliest suffix is represented there by a placeholder row that is its own source.
    Each interval takes a single aggregation, regardless of its size.
    """
    suffix_df = suffixes.rows.withColumn("suffix", F.struct("sequence", "position"))
    null_source = F.lit(None).cast(suffix_df.schema["suffix"].dataType)
    interval_keys = ["source", "lcp", "rank"]
    lcp = F.col("lcp")
    lookup_keys = {
        "sequence": F.col("suffix.sequence"),
        "position": F.col("suffix.position") + lcp,
    }
    frontier: list[DataFrame] = []
    for level in reversed(range(suffixes.n_doublings + 1)):
        ranked = suffix_df.filter(_has_full_rank(level))
        child_lcp = lcp + 2**level
        new_members = ranked.filter(~_has_full_rank(level + 1))
        members = union_all(
            [
                new_members.select(
                    "suffix", null_source.alias("source"), F.lit(0).alias("lcp")
                ),
                *frontier,
            ]
        )
        ranks = ranked.select(*lookup_keys, F.col("ranks")[level].alias("rank"))
        members = stage(
            members.withColumns(lookup_keys)
            .join(ranks.hint("merge"), list(lookup_keys), "left")
            .drop(*lookup_keys)
        )

        candidates = members.filter(F.isnotnull("rank"))
        child_intervals = candidates.groupBy(*interval_keys).agg(
            F.min("suffix").alias("earliest"), F.count("*").alias("n_rows")
        )
        child_intervals = stage(child_intervals.filter("n_rows > 1"))
        has_earlier_match = F.col("earliest") < F.col("suffix")
        updated = skew_aware_join(
            candidates,
            child_intervals,
            interval_keys,
            match_nulls=True,
            key_counts=child_intervals,
        ).select(
            "suffix",
            F.when(has_earlier_match, F.col("earliest"))
            .otherwise(F.col("source"))
            .alias("source"),
            F.when(has_earlier_match, child_lcp).otherwise(lcp).alias("lcp"),
        )
        placeholders = child_intervals.select("earliest", "earliest", child_lcp).toDF(
            "suffix", "source", "lcp"
        )
        frontier = [
            updated,
            members.filter(F.isnull("rank")).drop("rank"),
            placeholders,
        ]
    return union_all(frontier).filter(~F.col("suffix").eqNullSafe(F.col("source")))


def _has_full_rank(level: int) -> Column:
    """Check whether a suffix has a rank covering ``2**level`` symbols. If not, it shares no prefix of that length."""
    return (F.col("length") >= 2**level) & (F.size("ranks") > level)
