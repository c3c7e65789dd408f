import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from sensorhouse.operators import bags
from sensorhouse.operators.bloom import build_bloom_filter, probe_bloom_filter
from sensorhouse.operators.checksums import checksum
from sensorhouse.operators.components import connected_components
from sensorhouse.operators.joins import (
    estimate_size_bytes,
    can_broadcast,
    detect_hot_keys,
    skew_aware_join,
)
from sensorhouse.operators.minutes import pack_minutes, unpack_minutes
from sensorhouse.operators.numbering import add_row_numbers
from sensorhouse.operators.running import with_preceding_aggregates
from sensorhouse.session import temporary_settings
from sensorhouse.sources.staging import stage
from sensorhouse.sources.tables import create_small_df
from tests.support import assert_same_rows, at, to_multiset


def make_skewed_df(spark, num_rows=30_000):
    """Build a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id") % 500)
    return spark.range(num_rows, numPartitions=16).select(key.alias("key"), "id")


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def uncoalesced(hostile):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(hostile, settings):
        yield hostile


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(hostile, how, match_nulls):
    skewed_df = make_skewed_df(hostile)
    lookup_df = create_small_df(
        hostile,
        "key bigint, value string",
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (999, "e")],
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    condition = (
        F.col("key").eqNullSafe(F.col("other"))
        if match_nulls
        else F.col("key") == F.col("other")
    )
    assert detect_hot_keys(skewed_df, ["key"]) is not None
    assert_same_rows(
        to_multiset(
            skew_aware_join(skewed_df, lookup_df, "key", how, match_nulls=match_nulls)
        ),
        to_multiset(skewed_df.join(renamed_df, condition, how).drop("other")),
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(uncoalesced):
    lookup_df = uncoalesced.range(500).select(
        F.col("id").alias("key"), F.lit("x").alias("value")
    )
    assert (
        max_partition_size(make_skewed_df(uncoalesced).join(lookup_df, "key", "left"))
        > 10_000
    )
    assert (
        max_partition_size(
            skew_aware_join(make_skewed_df(uncoalesced), lookup_df, "key")
        )
        < 5_000
    )


def test_skew_aware_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_aware_join(
            make_skewed_df(spark), create_small_df(spark, "key int", [(0,)]), "key"
        )


def test_uniform_distribution_has_no_hot_keys(spark):
    assert (
        detect_hot_keys(
            spark.range(100_000).select((F.col("id") % 200).alias("key")), ["key"]
        )
        is None
    )


def test_can_broadcast_respects_session_threshold(spark):
    assert can_broadcast(spark.range(1000))
    assert not can_broadcast(spark.range(10**9))
    for threshold, expected in (
        ("8k", True),
        ("7KB", False),
        ("8000", True),
        ("-1", False),
    ):
        with temporary_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert can_broadcast(spark.range(1000)) == expected


def test_multiset_differences_preserve_duplicates_and_are_null_safe(spark):
    left = create_small_df(spark, "x int", [(1,)] * 3 + [(None,)] * 2 + [(2,)] * 2)
    right = create_small_df(spark, "x int", [(1,), (None,), (None,), (None,), (3,)])
    assert to_multiset(bags.find_missing_rows(left, right)) == Counter({(2,): 2})
    assert to_multiset(bags.except_all(left, right)) == Counter({(1,): 2, (2,): 2})


def test_repeat_rows_spreads_large_counts_across_partitions(uncoalesced):
    repeat_counts = {
        1: 400_001,
        2: bags.COPIES_PER_CHUNK,
        3: bags.COPIES_PER_CHUNK + 1,
        4: 0,
        5: -1,
    }
    repeated_df = bags.repeat_rows(
        create_small_df(uncoalesced, "x int, n bigint", repeat_counts.items()),
        ["x"],
        F.col("n"),
    )
    assert dict(repeated_df.groupBy("x").count().collect()) == {
        x: n for x, n in repeat_counts.items() if n > 0
    }
    assert max_partition_size(repeated_df) < 100_000


def test_checksum_ignores_row_order_but_not_duplicates_or_null_position(spark):
    base_rows = [(1, 2), (1, 2), (3, 4)]
    groups = [base_rows, base_rows[::-1], base_rows[1:], [(1, None)], [(None, 1)]]
    df = create_small_df(
        spark,
        "n int, x int, y int",
        [(n, *row) for n, group in enumerate(groups) for row in group],
    )
    checksums = [
        tuple(row[1])
        for row in df.groupBy("n").agg(checksum(["x", "y"])).orderBy("n").collect()
    ]
    assert checksums[0] == checksums[1] and len(set(checksums)) == 4


def test_detects_hot_keys_from_precomputed_counts(spark):
    counts_df = create_small_df(
        spark,
        "key int, n_rows bigint",
        [(0, 10**6), *((key, 10) for key in range(1, 50))],
    )
    assert to_multiset(
        counts_df.filter(detect_hot_keys(counts_df, ["key"], "n_rows"))
    ) == {(0, 10**6): 1}


def test_row_numbers_are_consecutive_across_uneven_and_empty_partitions(spark):
    numbered = add_row_numbers(
        spark.range(9000, numPartitions=9).filter("id < 500 or id % 2000 > 1200"), "n"
    )
    assert sorted(row.n for row in numbered.rows.collect()) == list(
        range(1, numbered.count + 1)
    )


def test_row_numbers_follow_sort_order(uncoalesced):
    rows = sorted(
        add_row_numbers(make_skewed_df(uncoalesced).drop("id"), "n", ["key"])
        .rows.select("n", "key")
        .collect()
    )
    assert [n for n, _ in rows] == list(range(1, 30_001))
    keys = [-1 if key is None else key for _, key in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    "block_bits, mostly_small",
    [((), False), ((4,), False), ((2, 3, 4), False), ((4,), True)],
)
def test_running_aggregates_match_sequential_scan(spark, block_bits, mostly_small):
    rng = random.Random(1)
    positions = rng.sample(range(-3000, 3000), 3000)
    rows = sorted(
        (rng.choice([-1] * 20 + list(range(20))), position, rng.choice([None, 1, 5, 9]))
        for position in positions
    )
    expected = Counter()
    for key in {row[0] for row in rows}:
        key_rows = [row for row in rows if row[0] == key]
        prefixes = accumulate(
            ([] if value is None else [value] for *_, value in key_rows), initial=[]
        )
        expected.update(
            (*row, sum(prefix) or None, max(prefix, default=None))
            for row, prefix in zip(key_rows, prefixes)
        )

    df = create_small_df(spark, "key int, position bigint, value bigint", rows)
    aggregates = {"total": (F.sum, "value"), "top": (F.max, "value")}
    assert_same_rows(
        to_multiset(
            with_preceding_aggregates(
                df, ["key"], "position", aggregates, block_bits, mostly_small
            )
        ),
        expected,
    )


def test_pack_unpack_round_trip_returns_distinct_minutes(spark):
    df = create_small_df(
        spark,
        "key int, create_at timestamp_ntz",
        [(1, at(m)) for m in (0, 0.5, 59, 60, -1)],
    )
    minutes = sorted(
        row.minute for row in unpack_minutes(pack_minutes(df, ["key"])).collect()
    )
    assert [minute - minutes[0] for minute in minutes] == [0, 1, 60, 61]


def test_connected_components_of_long_chain_star_and_pair(spark):
    groups = [range(600), range(1000, 1300), range(5000, 5002)]
    edges = (
        [(n, n + 1) for n in range(599)]
        + [(n, 1000) for n in groups[1]]
        + [(5000, 5001), (5001, 5000), (7000, 7000)]
    )
    components_df = connected_components(
        create_small_df(spark, "a bigint, b bigint", edges)
    )
    members = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in members) == [list(group) for group in groups]
    assert all(component in nodes for component, nodes in members)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    def make_keys(start, end):
        return spark.range(start, end).select(
            "id", F.when(F.col("id") % 2 == 0, 7).alias("other")
        )

    bloom_filter = build_bloom_filter(make_keys(0, 20_000), ["id", "other"], 20_000)
    matched_df = probe_bloom_filter(
        make_keys(0, 60_000), ["id", "other"], bloom_filter, "found"
    ).filter("found")
    assert matched_df.filter("id < 20000").count() == 20_000
    assert matched_df.filter("id >= 20000").count() < 0.005 * 40_000


def test_skew_aware_join_does_not_broadcast_exploded_side_when_lookup_is_large(spark):
    exploded_df = stage(spark.range(1)).select(
        F.explode(F.sequence("id", F.lit(100_000))).alias("id")
    )
    lookup_df = stage(spark.range(50_000))
    with temporary_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                estimate_size_bytes(lookup_df) - 1
            )
        },
    ):
        plan = (
            skew_aware_join(exploded_df, lookup_df, "id", "inner")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "Broadcast" not in plan
