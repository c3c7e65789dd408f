"""SimHash near-duplicate detection, with candidate pairs generated from deletion variants of fingerprint segments."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.llm.blocks import TextBlock, map_texts
from sensorhouse.llm.buckets import UnionFind, build_large_bucket_edges
from sensorhouse.llm.corpus import (
    pack_passthrough_columns,
    document_key,
    read_documents,
)
from sensorhouse.operators.components import connected_components
from sensorhouse.operators.joins import skew_aware_join, get_shuffle_partitions
from sensorhouse.sources.staging import stage

_SEED = 42
_BITS = 64
_MATRIX_SIDE = 1024

# Approximate cost of comparing one explicit pair, relative to one entry of an all-pairs matrix.
_PAIR_COST = 4
_RESULT_COLUMNS = ("document", "fingerprint", "component_id", "kept")


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if over half of the shingles' XXH64 hashes set it."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def build_variant_masks(
    max_distance: int, bits: Sequence[int] = range(_BITS)
) -> list[int]:
    """Build a mask for each of the ``bits`` where fingerprints can differ, selecting the rest of its segment.

    With more than ``max_distance / 2`` segments, two fingerprints within that Hamming distance differ by
    at most one bit in some segment, so they are equal under the mask that excludes that bit.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    n_segments = max_distance // 2 + 1
    bounds = [len(bits) * segment // n_segments for segment in range(n_segments + 1)]
    segments = [[2**bit for bit in bits[start:end]] for start, end in pairwise(bounds)]
    masks = [
        sum(segment) - excluded_bit for segment in segments for excluded_bit in segment
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def iter_candidate_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs into distinct ``fingerprints``, covering every pair within ``max_distance``.

    Fingerprints in a large bucket share the bucket's bits, so they are partitioned again by variants of the
    remaining bits. Buckets too small or too similar to benefit fall back to an all-pairs comparison.
    """
    if len(fingerprints) > _MATRIX_SIDE // 2:
        varying_bits = int(np.bitwise_or.reduce(fingerprints ^ fingerprints[0]))
        masks = build_variant_masks(
            max_distance, [bit for bit in range(_BITS) if varying_bits >> bit & 1]
        )
        bucket_sizes = np.concatenate(
            [np.unique(fingerprints & mask, return_counts=True)[1] for mask in masks]
        )
        if (
            _PAIR_COST * (bucket_sizes * (bucket_sizes - 1)).sum()
            < len(fingerprints) ** 2
        ):
            for mask in masks:
                yield from _iter_equal_pairs(fingerprints & mask)
            return
    chunks = np.split(
        np.arange(len(fingerprints)),
        range(_MATRIX_SIDE, len(fingerprints), _MATRIX_SIDE),
    )
    yield from (
        (rows[:, None], columns)
        for rows, columns in combinations_with_replacement(chunks, 2)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int = 32,
    block_size: int = 16_384,
) -> DataFrame:
    """Build edges (a, b) that connect distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Variants are self-joined on their bucket, and each pair is verified in the first bucket it shares.
    Buckets larger than ``max_bucket_size`` are sent to tasks in blocks, where :func:`iter_candidate_pairs`
    partitions them further. Both paths are exact.
    """
    masks = [F.lit(mask).cast("long") for mask in build_variant_masks(max_distance)]
    variants = (
        fingerprints.repartition(get_shuffle_partitions(fingerprints), "fingerprint")
        .select(
            F.col("fingerprint").alias("node"), F.explode(F.array(*masks)).alias("mask")
        )
        .withColumn(
            "bucket", F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))
        )
    )
    large_buckets = stage(
        variants.groupBy("bucket")
        .agg(F.count("*").alias("n_open"))
        .filter(F.col("n_open") > max_bucket_size)
    )

    small_bucket_variants = skew_aware_join(
        variants, large_buckets.select("bucket"), "bucket", "left_anti"
    )
    # Force a sort-merge join: Spark estimates one variant per fingerprint and would broadcast them via the driver.
    pairs = small_bucket_variants.alias("a").join(
        small_bucket_variants.alias("b").hint("merge"), "bucket"
    )
    differing_bits = F.col("a.node").bitwiseXOR(F.col("b.node"))
    first_shared_mask = F.coalesce(
        *(F.when(differing_bits.bitwiseAND(mask) == 0, mask) for mask in masks)
    )
    is_edge = (F.bit_count(differing_bits) <= max_distance) & (
        first_shared_mask == F.least("a.mask", "b.mask")
    )
    edges = (
        pairs.filter((F.col("a.node") < F.col("b.node")) & is_edge)
        .select("a.node", "b.node")
        .toDF("a", "b")
    )

    members = variants.select(
        "bucket", F.struct("node").alias("member"), F.lit(False).alias("is_settled")
    )
    tile_edges_fn = partial(_build_tile_edges, max_distance)
    return edges.unionByName(
        build_large_bucket_edges(
            members,
            large_buckets.withColumn("n_settled", F.lit(0)),
            tile_edges_fn,
            block_size,
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. For every row, returns its
    ``document`` key, its 64-bit ``fingerprint``, the smallest ``doc_id`` in its component as
    ``component_id``, and a ``kept`` flag that marks the component's canonical document.

    Fingerprints are deduplicated first, so any number of exact duplicates takes one index entry.

    A text shorter than a shingle counts as one shingle; null or blank texts have fingerprint zero. Null
    ids sort last, and a component with only null ids has a null ``component_id``. Rows with the same id
    and text get the same result. Ties between different texts with the same id go to the smaller text
    hash. Long texts are not split across tasks, so task memory grows with text length.
    """

    def compute_fingerprints(block: TextBlock) -> list[list[int]]:
        return [[compute_simhash(text, shingle_words) for text in block.texts]]

    keyed_docs = docs.select(
        pack_passthrough_columns(keep, _RESULT_COLUMNS),
        document_key().alias("document"),
        "text",
    )
    hashed_docs = stage(
        map_texts(
            keyed_docs,
            lambda: compute_fingerprints,
            "fingerprint long",
            ("carried", "document"),
        )
    )
    sort_key = F.struct(F.isnull("document.doc_id").alias("has_no_id"), "document")
    fingerprints = stage(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = stage(fingerprints.join(components, "fingerprint"))
    canonical_by_component = members.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    canonical_by_member = skew_aware_join(
        members, canonical_by_component, "component"
    ).select("fingerprint", "keeper")
    canonical_doc = F.coalesce("keeper", "first")["document"].alias("keeper")
    canonical_lookup = stage(
        fingerprints.join(canonical_by_member, "fingerprint", "left").select(
            "fingerprint", canonical_doc
        )
    )
    return skew_aware_join(hashed_docs, canonical_lookup, "fingerprint").select(
        "carried.*",
        "document",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("document") == F.col("keeper")).alias("kept"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and component, using 4-word shingles and a maximum Hamming distance of 4."""
    components = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id", "kept"
    )


def _build_tile_edges(
    max_distance: int, left: pa.StructArray, right: pa.StructArray
) -> np.ndarray:
    fingerprints = np.union1d(left.field("node"), right.field("node"))
    union_find = UnionFind(fingerprints)
    for a, b in iter_candidate_pairs(fingerprints, max_distance):
        is_match = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        union_find.join(*(indices[is_match] for indices in np.broadcast_arrays(a, b)))
    return union_find.links()


def _iter_equal_pairs(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(values)
    sorted_values = values[order]
    positions = np.arange(len(values))
    offset = 1
    run_ends = np.searchsorted(sorted_values, sorted_values, "right")
    while len(positions := positions[positions + offset < run_ends[positions]]):
        yield order[positions], order[positions + offset]
        offset += 1
