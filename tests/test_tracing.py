"""Compare the tracing jobs with brute-force references, using limits low enough to exercise every code path."""

import random
from collections import Counter
from itertools import combinations

import pytest

from sensorhouse.model import FEED
from sensorhouse.plans.tracing import recall
from sensorhouse.plans.tracing.exposure import expired_product_exposure
from sensorhouse.plans.tracing.misspellings import misspelled_product_groups
from sensorhouse.plans.tracing.recall import recall_spread, trace_recall
from sensorhouse.sources.tables import read_table
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    at,
    to_multiset,
    make_feed,
    reading,
    write_tables,
)


def test_recall_matches_sql_definition_when_days_are_split_into_blocks(
    spark, awkward_dir
):
    traced_df = trace_recall(
        read_table(spark, awkward_dir, FEED), contacts_per_block=40
    )
    assert_matches_sql_definition(recall_spread, traced_df, awkward_dir)


@pytest.mark.parametrize("step, n_reached", [(0, 1001), (1, 1001), (-1, 2)])
def test_recall_propagates_along_long_chain_but_not_backward_in_time(
    spark, step, n_reached
):
    chain = [
        reading(
            serial=f"s{n // 2}",
            product=f"p{(n + 1) // 2}",
            time=at(720 + step * n / 2),
            shelf_days=88 if n else 0,
        )
        for n in range(1000)
    ]
    assert trace_recall(make_feed(spark, chain)).count() == n_reached


def test_same_timestamp_chain_spanning_many_blocks_converges_in_few_passes(
    spark, monkeypatch
):
    passes, original_trace = [], recall._trace_blocks
    monkeypatch.setattr(
        recall,
        "_trace_blocks",
        lambda contacts: passes.append(1) or original_trace(contacts),
    )
    chain = [
        reading(
            serial=f"s{n // 2}", product=f"p{(n + 1) // 2}", shelf_days=88 if n else 0
        )
        for n in range(200)
    ]
    assert trace_recall(make_feed(spark, chain), contacts_per_block=20).count() == 201
    assert len(passes) <= 4


def test_exposure_handles_skewed_serial_with_microsecond_timestamps(hostile, tmp_path):
    rng = random.Random(1)
    rows = [
        reading(
            time=at(rng.choice([0, 30, 45]) + rng.randrange(3000) / 10**6),
            product=product,
            shelf_days=shelf_days,
        )
        for product, shelf_days in zip(
            rng.choices("pppppqr", k=4000), rng.choices([88] * 19 + [0], k=4000)
        )
    ]
    data_dir = write_tables(
        tmp_path, sensor_feed=[*rows, reading(serial="s2", shelf_days=0)]
    )
    assert (
        assert_matches_sql_definition(
            expired_product_exposure,
            expired_product_exposure(hostile, data_dir),
            data_dir,
        )
        > 100
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_misspelling_groups_match_brute_force_pairwise_search(spark, tmp_path):
    def is_one_edit_apart(shorter, longer):
        positions = range(len(longer))
        return any(
            longer[:i] + longer[i + 1 :] in (shorter, shorter[:i] + shorter[i + 1 :])
            for i in positions
            if len(longer) - len(shorter) < 2
        )

    # Synthetic names: short strings over a small alphabet, and very long strings that differ near either end.
    rng = random.Random(4)
    names = [
        "".join(rng.choices("abA \U0001f600", k=rng.choice([0, 1, 4, 5, 5, 6])))
        for _ in range(160)
    ]
    names += [
        "y" * 3000,
        "y" * 2999 + "z",
        "z" + "y" * 3000,
        "y" * 1500 + "zz" + "y" * 1498,
    ]
    counts = Counter(names)
    groups = reference_components(
        counts,
        (
            pair
            for pair in combinations(sorted(counts, key=len), 2)
            if is_one_edit_apart(*pair)
        ),
    )
    expected = Counter(
        (
            name,
            counts[name],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for name, group in groups.items()
        if len(group) > 1
    )
    data_dir = write_tables(
        tmp_path, sensor_feed=[reading(product=name) for name in names]
    )
    assert_same_rows(to_multiset(misspelled_product_groups(spark, data_dir)), expected)
