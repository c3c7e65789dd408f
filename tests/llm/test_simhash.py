import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorhouse.llm.corpus import read_documents
from sensorhouse.llm.simhash import (
    iter_candidate_pairs,
    build_fingerprint_edges,
    find_near_duplicates,
    simhash_components,
    build_variant_masks,
)
from sensorhouse.operators.components import connected_components
from sensorhouse.sources.staging import stage
from sensorhouse.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_with_conflicting_columns,
    brute_force_components,
    random_text,
    write_corpus,
)
from tests.support import to_multiset


def reference_fingerprint(text) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def is_near(a: int, b: int) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= 4


def brute_force_clusters(rows) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components({value for _, value in fingerprints}, is_near)

    def get_component_id(value):
        return min(
            (
                n
                for n, other in fingerprints
                if n is not None and components[other] == components[value]
            ),
            default=None,
        )

    return Counter(
        (doc_id, f"{value:016x}", get_component_id(value))
        for doc_id, value in fingerprints
    )


def test_components_match_brute_force(spark, tiny_dir):
    rows = read_documents(spark, tiny_dir).select("doc_id", "text").collect()
    assert to_multiset(
        simhash_components(spark, tiny_dir).drop("kept")
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize("is_empty", [False, True])
def test_components_on_edge_case_and_empty_tables_without_broadcasts(
    hostile, tmp_path, is_empty
):
    base_text = random_text(0, 300)
    rows = (
        []
        if is_empty
        else [
            *EDGE_CASE_ROWS,
            *((n, f"{base_text} {random_text(n, n % 9)}") for n in range(80)),
        ]
    )
    assert to_multiset(
        simhash_components(hostile, write_corpus(hostile, tmp_path, rows)).drop("kept")
    ) == brute_force_clusters(rows)


def test_keeps_one_document_per_cluster(spark):
    rows = [(None, "a b"), (7, "A  b"), (7, "a\nb"), (8, "a b"), (None, "c")]
    result_df = find_near_duplicates(
        make_docs_with_conflicting_columns(spark, rows)
    ).select("doc_id", "component_id", "kept")
    assert to_multiset(result_df) == Counter(
        [
            (None, 7, False),
            (7, 7, True),
            (7, 7, False),
            (8, 7, False),
            (None, None, True),
        ]
    )


@pytest.mark.parametrize("distance", range(8))
def test_fingerprints_within_hamming_distance_share_a_variant(distance):
    rng = random.Random(distance)
    masks = build_variant_masks(distance)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize("most_partners, block_size", [(1000, 1000), (3, 7)])
def test_skewed_buckets_preserve_connectivity(spark, most_partners, block_size):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 63, 3), 5))
        for centre in centres * 70
    }
    fingerprints_df = create_small_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    actual = dict(
        connected_components(
            build_fingerprint_edges(fingerprints_df, 4, most_partners, block_size)
        ).collect()
    )

    expected = brute_force_components(fingerprints, is_near)
    label_pairs = {
        (actual.get(value, value), expected[value]) for value in fingerprints
    }
    assert (
        len(fingerprints)
        > len(label_pairs)
        == len(set(expected.values()))
        == len({actual_label for actual_label, _ in label_pairs})
        > 3
    )


def test_splitting_skewed_bucket_reduces_comparisons_and_preserves_connectivity(spark):
    # All fingerprints share their lowest segment. Every tenth has a near duplicate and a copy one bit over the threshold.
    rng = random.Random(0)
    skewed_bucket = [rng.getrandbits(42) << 21 for _ in range(4000)]
    skewed_bucket += [
        value ^ sum(1 << bit for bit in rng.sample(range(21, 63), n))
        for value in skewed_bucket[::10]
        for n in (4, 5)
    ]
    fingerprints = np.unique(skewed_bucket)
    near_pairs = {
        (a, b)
        for a, b in zip(
            *np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4)
        )
        if a < b
    }

    candidate_pairs = [
        tuple(sorted(pair))
        for a, b in iter_candidate_pairs(fingerprints, 4)
        for pair in zip(a, b)
    ]
    assert (
        near_pairs <= set(candidate_pairs)
        and 100 * len(candidate_pairs) < len(fingerprints) * (len(fingerprints) - 1) / 2
    )

    fingerprints_df = create_small_df(
        spark, "fingerprint long", [(value,) for value in skewed_bucket]
    )
    actual = dict(
        connected_components(build_fingerprint_edges(fingerprints_df, 4)).collect()
    )
    expected = brute_force_components(
        {int(fingerprints[i]) for pair in near_pairs for i in pair}, is_near
    )
    assert actual.keys() == expected.keys()
    label_pairs = {(actual[value], expected[value]) for value in actual}
    assert len(label_pairs) == len(set(actual.values())) == len(set(expected.values()))


def test_variants_are_not_broadcast_for_small_inputs(spark):
    fingerprints_df = stage(
        spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    )
    plan = (
        build_fingerprint_edges(fingerprints_df, 4)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin [bucket" in plan and not re.search(
        r"BroadcastHashJoin .*bit_count", plan
    )
