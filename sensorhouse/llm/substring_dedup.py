"""Remove duplicate passages using MinHash LSH banding over paragraphs.

Candidate generation shuffles only hash keys for the full corpus. The few segments that share a key
are then re-read with their text, and every removal is verified by comparing their words.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorhouse.functions.columns import truncate_divide
from sensorhouse.llm.blocks import (
    NOT_WHITE_SPACE,
    TextBlock,
    to_record_batch,
    to_list_array,
    map_texts,
    iter_text_blocks,
)
from sensorhouse.llm.buckets import build_large_bucket_edges, build_spanning_edges
from sensorhouse.llm.corpus import document_key, read_documents, make_unique_column_name
from sensorhouse.llm.minhash import WordHashes, jaccard_matrix
from sensorhouse.llm.passages import (
    ECHO,
    PARAGRAPH,
    STRETCH,
    PassageDedupConfig,
    PassageSegments,
)
from sensorhouse.operators.bags import union_all
from sensorhouse.operators.checksums import checksum
from sensorhouse.operators.components import connected_components
from sensorhouse.operators.joins import (
    estimate_size_bytes,
    skew_aware_join,
    get_shuffle_partitions,
)
from sensorhouse.session import temporary_settings
from sensorhouse.sources.staging import (
    SHUFFLE_CLEANUP_SETTINGS,
    stage,
    stage_with_cleanup,
)

_RESULT_SCHEMA = """text string, has_repeat boolean, n_removed_bytes long,
    removed_spans array<struct<start: int, end: int, source_id: long>>"""
_CROWD_BLOCK = 128
_SEGMENTS_PER_BATCH = 8192
_TEXT_BYTES_PER_GROUP = 2**22


def remove_repeated_passages(
    docs: DataFrame,
    rules: PassageDedupConfig = PassageDedupConfig(),
    *,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence by ``doc_id`` and then position.

    Each line or run of short lines with at least one shingle is a paragraph. Paragraphs that share a
    MinHash band are verified by the exact Jaccard similarity of their shingles and clustered into
    connected components. Overlapping groups of short lines are matched too, but each links to only one
    earlier segment, so transitive matches between slightly shifted groups cannot remove new text.

    To catch duplicates within a line, every window of ``least_words`` words that exactly matches one
    starting earlier is also removed. Words are split on whitespace, and only A to Z are lowercased.

    For each row, returns the remaining ``text``, ``has_repeat`` (also true for the retained copy),
    ``n_removed_bytes`` and the merged ``removed_spans``: ``start`` and ``end`` in UTF-8 bytes, and the
    smallest ``source_id`` with an earlier occurrence of the passage.

    Null text becomes an empty string, and null ids sort first. Rows with the same id and text are one
    document and get the same result; different texts with the same id are ordered by hash. Long texts
    are not split, and a task needs about 30 times the size of the text in memory.
    """
    if (
        not 0 < min(rules.shingle_words, rules.seed_words, rules.group_words)
        or rules.seed_words > rules.least_words
    ):
        raise ValueError(
            "all lengths must be positive, and seed_words at most least_words"
        )
    spark = docs.sparkSession
    with temporary_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        removals = stage_with_cleanup(
            spark, partial(_find_spans_to_remove, docs, rules)
        )
    key_col = make_unique_column_name(docs, "document")
    spans_col = make_unique_column_name(docs, "spans")
    # Removals grow with the corpus, so never broadcast them. Spark splits partitions skewed by duplicate rows here.
    docs_with_spans = docs.withColumn(key_col, document_key()).join(
        removals.toDF(key_col, spans_col).hint("merge"), key_col, "left"
    )
    return map_texts(
        docs_with_spans,
        lambda: partial(_remove_spans_from_block, spans_col),
        _RESULT_SCHEMA,
        keep,
        reads=[spans_col],
    )


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each document with duplicate passages removed, along with the removed spans."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def _find_spans_to_remove(docs: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Return the word spans to remove from each document that contains a repeated passage."""
    spark = docs.sparkSession
    segments = stage_with_cleanup(
        spark, partial(_find_candidate_segments, docs, rules), partition_by="kind"
    )
    segments = segments.withColumn("place", F.struct("document", "start", "end"))
    lsh_segments = segments.where(F.col("kind") < STRETCH)
    seed_segments = segments.where(F.col("kind") == STRETCH)
    paragraphs = _deduplicate_segments(lsh_segments)
    stretches = _deduplicate_segments(seed_segments)

    origins = stage_with_cleanup(
        spark, partial(_find_cluster_origins, paragraphs, rules)
    )
    clustered = paragraphs.join(origins, "node", "left").where(
        "n_rows > 1 OR origin IS NOT NULL"
    )
    fuzzy_matches = _join_segment_sources(
        lsh_segments,
        paragraphs,
        clustered.withColumn("source", F.coalesce("origin", "first")),
    )
    exact_matches = _join_segment_sources(
        seed_segments,
        stretches,
        stretches.where("n_rows > 1").withColumn("source", F.col("first")),
    )
    duplicates = fuzzy_matches.where(~_spans_overlap("place", "source")).union(
        exact_matches.where("place != source")
    )
    removals = [
        duplicates.select("place.*", F.col("source.document").alias("source")),
        segments.where(F.col("kind") == ECHO).select(
            "place.*", F.col("document").alias("source")
        ),
        stage_with_cleanup(spark, partial(_find_duplicate_windows, stretches, rules)),
    ]
    span = F.struct("start", "end", F.col("source.doc_id").alias("source_id"))
    doc_spans = union_all(removals).select(
        span.alias("span"),
        F.posexplode(F.array("document", "source")).alias("side", "key"),
    )
    return doc_spans.groupBy("key").agg(
        F.collect_set(F.when(F.col("side") == 0, F.col("span"))).alias("spans")
    )


def _deduplicate_segments(pieces: DataFrame) -> DataFrame:
    """Deduplicate segments by text and assign ``node`` ids in order of ``first`` occurrence."""
    distinct = pieces.groupBy("text").agg(
        F.min("place").alias("first"),
        F.count("*").alias("n_rows"),
        F.any_value("keys").alias("keys"),
        F.bool_or(F.col("kind") == PARAGRAPH).alias("is_whole"),
    )
    return stage(
        distinct.orderBy("first").withColumns(
            {"node": F.monotonically_increasing_id(), **_digest()}
        )
    )


def _join_segment_sources(
    pieces: DataFrame, nodes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Inner join each segment's ``place`` to its node's ``source`` on the digest, or on the text if digests collide."""
    digest_cols = list(_digest())
    join_keys = (
        digest_cols
        if nodes.groupBy(*digest_cols).count().where("count > 1").isEmpty()
        else ["text"]
    )
    return skew_aware_join(
        pieces,
        sources.select(*join_keys, "source"),
        join_keys,
        "inner",
        key_counts=nodes,
    ).select("place", "source")


def _digest() -> dict[str, Column]:
    return {f"digest{salt}": F.xxhash64(F.lit(salt), "text") for salt in range(2)}


def _find_candidate_segments(docs: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Return the segments that share a key with another segment, with the shared ``keys`` and their ``text``."""
    keyed_docs = docs.select(document_key().alias("document"), "text").withColumn(
        "handle", F.xxhash64("document")
    )
    shared_keys = _find_shared_keys(keyed_docs.drop("document"), rules)
    keys_by_doc = stage(
        shared_keys.groupBy("handle").agg(F.collect_set("key").alias("shared"))
    )
    segment_schema = StructType.fromDDL(
        "start int, end int, kind tinyint, keys array<long>, text string"
    )
    schema = StructType([keyed_docs.schema["document"], *segment_schema]).toNullable()
    extract_segments = partial(_extract_segments, rules, to_arrow_schema(schema))
    candidate_docs = keyed_docs.join(keys_by_doc.hint("merge"), "handle")
    return candidate_docs.mapInArrow(
        lambda batches: extract_segments(batches), schema
    ).withColumns(_digest())


def _find_shared_keys(docs: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Return each ``key`` shared by multiple segments, with the ``handle`` of every document containing it.

    Keys are shuffled as arrays into enough groups to bound the size of each. A block emits a key to its
    group at most once; keys already known to be shared within the block are salted with the document
    handle. Even a hot key found in a third of all documents thus adds one entry per block to its group.
    """
    n_groups = min(
        max(
            8 * get_shuffle_partitions(docs),
            estimate_size_bytes(docs) // _TEXT_BYTES_PER_GROUP,
        ),
        2**31 - 1,
    )

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            segments = PassageSegments(block, rules)
            segment_handles = block.rows["handle"].to_numpy()[segments.owners]
            for is_shared, key_indices in zip(
                (False, True), segments.distinct_keys(), strict=True
            ):
                keys, handles = (
                    segments.keys[key_indices],
                    segment_handles[segments.holders[key_indices]],
                )
                group_ids = (keys ^ handles if is_shared else keys) % n_groups
                order = np.argsort(group_ids)
                groups, starts = np.unique(group_ids[order], return_index=True)
                list_arrays = (
                    to_list_array(np.append(starts, len(order)), values[order])
                    for values in (keys, handles)
                )
                yield pa.record_batch(
                    [groups, np.full(len(groups), is_shared), *list_arrays],
                    names=shuffle_schema.names,
                )

    def filter_shared_keys(group: pa.Table) -> pa.Table:
        keys, handles = (group[name].combine_chunks() for name in ("keys", "handles"))
        _, codes, counts = np.unique(
            keys.flatten(), return_inverse=True, return_counts=True
        )
        is_shared = np.repeat(group["is_shared"].to_numpy(), keys.value_lengths()) | (
            counts[codes] > 1
        )
        return pa.table({"key": keys.flatten(), "handle": handles.flatten()}).filter(
            is_shared
        )

    shuffle_schema = StructType.fromDDL(
        "group long, is_shared boolean, keys array<long>, handles array<long>"
    )
    return (
        docs.mapInArrow(partition_keys, shuffle_schema)
        .groupBy("group")
        .applyInArrow(filter_shared_keys, "key long, handle long")
    )


def _extract_segments(
    rules: PassageDedupConfig, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        segments = PassageSegments(block, rules)
        text, offsets = segments.plain_text()
        is_shared = np.asarray(pc.is_in(segments.keys, block.rows["shared"].flatten()))
        candidates, key_starts = np.unique(
            segments.holders[is_shared], return_index=True
        )
        keys = to_list_array(
            np.append(key_starts, is_shared.sum()), segments.keys[is_shared]
        )
        for batch_start in range(0, len(candidates), _SEGMENTS_PER_BATCH):
            indices = candidates[batch_start : batch_start + _SEGMENTS_PER_BATCH]
            starts, ends, kinds, doc_indices = (
                a[indices]
                for a in (
                    segments.firsts,
                    segments.ends,
                    segments.kinds,
                    segments.owners,
                )
            )
            byte_bounds = offsets[starts], np.where(kinds == ECHO, 0, offsets[ends] - 1)
            texts = [
                text[start:end]
                for start, end in zip(
                    *(bound.tolist() for bound in byte_bounds), strict=True
                )
            ]
            document = block.rows["document"].take(doc_indices)
            doc_starts = segments.words.bounds[doc_indices]
            locations = document, starts - doc_starts, ends - doc_starts
            yield to_record_batch(
                [*locations, kinds, keys.slice(batch_start, len(indices)), texts],
                schema,
            )


def _find_duplicate_windows(
    stretches: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Return the window spans that a stretch shares with a different, earlier one, e.g. at a passage boundary.

    Each window is matched to its first occurrence by hash, then verified by comparing the words.
    """
    seeded = stretches.select("node", "first", "text", F.col("keys")[0].alias("seed"))
    shared_seeds = stage(
        seeded.groupBy("seed").count().where("count > 1").select("seed")
    )
    candidates = skew_aware_join(seeded, shared_seeds, "seed", "left_semi")
    hashed = stage(
        _with_shingles(candidates, rules.least_words, ["node", "first", "text"])
    )

    # A stretch has at most window_size windows, so the node id and offset can be packed into one integer.
    window_size = rules.least_words
    windows = hashed.select("node", F.posexplode("shingles").alias("offset", "window"))
    windows = windows.withColumn(
        "address", F.col("node") * window_size + F.col("offset")
    )
    first_occurrences = windows.groupBy("window").agg(
        F.min("address").alias("earliest"), F.count("*").alias("n_rows")
    )
    first_occurrences = stage(first_occurrences.where("n_rows > 1"))
    matches = stage(
        skew_aware_join(
            windows,
            first_occurrences.drop("n_rows"),
            "window",
            "inner",
            key_counts=first_occurrences,
        )
        .where("address != earliest")
        .withColumns(
            {
                "source": truncate_divide("earliest", window_size),
                "shift": F.col("earliest") % window_size - F.col("offset"),
            }
        )
        .groupBy("node", "source", "shift")
        .agg(
            F.min("offset").alias("start"), (F.max("offset") + window_size).alias("end")
        )
    )

    def slice_words(text: str, shift: Column) -> Column:
        return F.slice(
            F.split(text, " "),
            (F.col("start") + shift + 1).cast("int"),
            F.col("end") - F.col("start"),
        )

    texts = hashed.select("node", "first", "text")
    source_texts = texts.toDF("source", "source_place", "source_text")
    pairs = skew_aware_join(
        matches.join(texts, "node"), source_texts, "source", "inner", keys_from=matches
    )
    return pairs.where(
        slice_words("text", F.lit(0)) == slice_words("source_text", F.col("shift"))
    ).select(
        "first.document",
        *(
            (F.col("first.start") + F.col(bound)).alias(bound)
            for bound in ("start", "end")
        ),
        F.col("source_place.document").alias("source"),
    )


def _find_cluster_origins(
    paragraphs: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Map each ``node`` with a near-duplicate to its ``origin``, the earliest location in its connected component."""
    components = connected_components(_build_paragraph_edges(paragraphs, rules))
    earliest = components.groupBy("component").agg(F.min("node").alias("node"))
    origins = stage(
        earliest.join(paragraphs, "node").select(
            "component", F.col("first").alias("origin")
        )
    )
    return skew_aware_join(components, origins, "component").select("node", "origin")


def _build_paragraph_edges(
    paragraphs: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Build edges (a, b) that connect similar paragraphs and link each line group to one earlier segment.

    Paragraph connectivity matches an all-pairs comparison within each bucket. Every member is first
    compared with the bucket's most frequent member, its leader. This resolves most members regardless
    of bucket size; :func:`build_large_bucket_edges` compares the rest with all others. Overlapping
    segments are never linked.
    """
    entries = paragraphs.withColumn("bucket", F.explode("keys"))
    leader = F.min(F.struct(-F.col("n_rows"), "node"))["node"].alias("leader")
    text_hash_col = "first.document.text_hash"
    has_disjoint_pair = (F.min(text_hash_col) != F.max(text_hash_col)) | (
        F.max("first.start") >= F.min("first.end")
    )
    leaders = entries.groupBy("bucket").agg(
        leader, F.count("*").alias("n_rows"), has_disjoint_pair.alias("lie_apart")
    )
    leaders = stage(leaders.where("lie_apart").drop("lie_apart"))
    entries = entries.select("node", "bucket")
    entries = stage(
        skew_aware_join(
            entries, leaders.drop("n_rows"), "bucket", "inner", key_counts=leaders
        )
    )
    shingle_sets = paragraphs.join(entries, "node", "left_semi")
    shingle_sets = _with_shingles(
        shingle_sets, rules.shingle_words, ["node", "first", "is_whole"]
    )
    shingle_sets = shingle_sets.withColumn("shingles", F.array_distinct("shingles"))
    shingle_sets = stage(shingle_sets.select("node", F.struct("*").alias("member")))

    pairs = (
        entries.where("node != leader")
        .select("node", "leader")
        .distinct()
        .join(shingle_sets, "node")
    )
    pairs = skew_aware_join(
        pairs, shingle_sets.toDF("leader", "leading"), "leader", key_counts=leaders
    )
    is_similar = (
        _jaccard(F.col("member.shingles"), F.col("leading.shingles"))
        >= rules.similarity
    )
    is_after_leader = F.col("node") > F.col("leader")
    verified = stage(
        pairs.where(
            is_similar & ~_spans_overlap("member.first", "leading.first")
        ).select(
            "node",
            "leader",
            F.when(is_after_leader, F.col("member.is_whole"))
            .otherwise(F.col("leading.is_whole"))
            .alias("later_is_whole"),
            (
                is_after_leader | (F.col("member.is_whole") & F.col("leading.is_whole"))
            ).alias("is_settled"),
        )
    )
    non_leaders = (
        entries.where("node != leader")
        .join(verified, ["node", "leader"], "left")
        .fillna(False, ["is_settled"])
    )
    remaining_edges = _build_unresolved_bucket_edges(
        stage(non_leaders.select("bucket", "node", "is_settled")), shingle_sets, rules
    )

    # An edge lists its later node first, unless that node is a line group. Each group keeps only its earliest such edge.
    endpoints = F.sort_array(F.array("node", "leader"))
    endpoints = F.when(F.col("later_is_whole"), F.reverse(endpoints)).otherwise(
        endpoints
    )
    edges = stage(
        verified.select(endpoints[0].alias("a"), endpoints[1].alias("b")).unionByName(
            remaining_edges
        )
    )
    return edges.where("a > b").unionByName(
        edges.where("a < b").groupBy("b").agg(F.min("a").alias("a"))
    )


def _build_unresolved_bucket_edges(
    non_leaders: DataFrame, shingle_sets: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Build edges for the ``non_leaders`` left unresolved by the comparison with their bucket's leader.

    Most share only a boilerplate line. Members with too many unique shingles cannot reach the
    similarity threshold and are pruned before the pairwise comparison. Buckets with the same members
    in different bands are deduplicated, so they are compared only once.
    """

    def find_unresolved_buckets(members: DataFrame) -> DataFrame:
        counts = F.count_if(~F.col("is_settled")).alias("n_open"), F.count_if(
            "is_settled"
        ).alias("n_settled")
        fingerprint = F.coalesce(
            checksum(["node", "is_settled"]), F.array("bucket")
        ).alias("content")
        buckets = (
            members.groupBy("bucket")
            .agg(*counts, fingerprint)
            .where("n_open > 0 AND n_open + n_settled > 1")
        )
        distinct = buckets.groupBy("n_open", "n_settled", "content").agg(
            F.min("bucket").alias("bucket")
        )
        return stage(distinct.drop("content"))

    candidates = stage(
        skew_aware_join(
            non_leaders,
            find_unresolved_buckets(non_leaders).select("bucket"),
            "bucket",
            "left_semi",
        )
    )
    shingles = shingle_sets.join(candidates, "node", "left_semi").select(
        "node", F.explode("member.shingles").alias("shingle")
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("n_holders"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.where("n_holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_own"))
    )
    size = F.size("member.shingles")
    eligible = shingle_sets.join(unique_counts, "node", "left").where(
        (size - F.coalesce("n_own", F.lit(0))) / size >= rules.similarity
    )
    members = stage(
        candidates.join(eligible, "node").select(
            "bucket", "node", "member", "is_settled"
        )
    )
    return build_large_bucket_edges(
        members,
        find_unresolved_buckets(members),
        partial(_build_tile_edges, rules.similarity),
        _CROWD_BLOCK,
    )


def _build_tile_edges(
    similarity: float, left: pa.StructArray, right: pa.StructArray
) -> np.ndarray:
    """Build spanning edges where the later node is a paragraph, and (earliest match, line group) edges otherwise."""
    is_similar = _is_similar_and_disjoint(similarity, left, right)
    (a, b), (a_is_paragraph, b_is_paragraph) = _reshape_for_pairwise(
        left, right, "node", "is_whole"
    )
    later_is_paragraph = np.where(a > b, a_is_paragraph, b_is_paragraph)
    group_edges = np.stack([np.minimum(a, b), np.maximum(a, b)])[
        :, is_similar & ~later_is_paragraph
    ]
    group_edges = group_edges[:, np.argsort(group_edges[0])]
    spanning_edges = build_spanning_edges(left, right, is_similar & later_is_paragraph)
    return np.concatenate(
        [
            spanning_edges,
            group_edges[:, np.unique(group_edges[1], return_index=True)[1]],
        ],
        axis=1,
    )


def _is_similar_and_disjoint(
    similarity: float, left: pa.StructArray, right: pa.StructArray
) -> np.ndarray:
    locations = left.field("first"), right.field("first")
    (a_start, b_start), (a_end, b_end) = _reshape_for_pairwise(
        *locations, "start", "end"
    )
    ((a_hash, b_hash),) = _reshape_for_pairwise(
        *(location.field("document") for location in locations), "text_hash"
    )
    overlap = (a_hash == b_hash) & (a_start < b_end) & (b_start < a_end)
    return (
        jaccard_matrix(left.field("shingles"), right.field("shingles")) >= similarity
    ) & ~overlap


def _reshape_for_pairwise(
    left: pa.StructArray, right: pa.StructArray, *names: str
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each named field as a left column vector and a right row vector for pairwise NumPy broadcasting."""
    return [
        (np.asarray(left.field(name))[:, None], np.asarray(right.field(name)))
        for name in names
    ]


def _with_shingles(pieces: DataFrame, size: int, keep: Sequence[str]) -> DataFrame:
    def hash_shingles(block: TextBlock) -> list[pa.Array]:
        words = block.words(NOT_WHITE_SPACE)
        bounds, hashes = WordHashes(words).shingles(
            words.bounds[:-1], words.bounds[1:], size
        )
        return [to_list_array(bounds, hashes.view(np.int64))]

    return map_texts(pieces, lambda: hash_shingles, "shingles array<long>", keep)


def _jaccard(a: Column, b: Column) -> Column:
    union_size = F.size(F.array_union(a, b))
    return (F.size(a) + F.size(b) - union_size) / union_size


def _spans_overlap(left_col: str, right_col: str) -> Column:
    a, b = F.col(left_col), F.col(right_col)
    return (
        (a["document"] == b["document"])
        & (a["start"] < b["end"])
        & (b["start"] < a["end"])
    )


def _remove_spans_from_block(column: str, block: TextBlock) -> zip:
    span_lists = block.rows[column]
    starts, ends, source_ids = span_lists.flatten().flatten()
    source_ids = np.where(
        source_ids.is_valid(), source_ids.fill_null(0).to_numpy().astype(object), None
    )
    spans = zip(
        starts.to_numpy().tolist(), ends.to_numpy().tolist(), source_ids, strict=True
    )
    spans_per_doc = (
        None if size is None else list(islice(spans, size))
        for size in span_lists.value_lengths().to_pylist()
    )
    return zip(*map(_remove_spans_from_text, block.texts, spans_per_doc), strict=True)


def _remove_spans_from_text(text: bytes, spans: list[tuple] | None) -> tuple:
    if not spans:
        return text, spans is not None, 0, []
    merged: list[list] = []
    for start, end, source_id in sorted(spans, key=itemgetter(0)):
        if not merged or start > merged[-1][1]:
            merged.append([start, end, set()])
        merged[-1][1] = max(merged[-1][1], end)
        merged[-1][2].add(source_id)
    is_word_byte = np.frombuffer(text.translate(NOT_WHITE_SPACE), bool)
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    removed = [
        (int(starts[start]), int(ends[end - 1]), min(ids - {None}, default=None))
        for start, end, ids in merged
    ]
    bounds = [0, *(bound for span in removed for bound in span[:2]), len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return remaining_text, True, len(text) - len(remaining_text), removed
