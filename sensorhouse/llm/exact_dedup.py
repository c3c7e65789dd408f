"""Exact deduplication by comparing manifests of content-defined chunks. Uses only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.llm.corpus import (
    pack_passthrough_columns,
    document_key,
    read_documents,
    text_or_empty,
)
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.sources.staging import stage

MIN_CHUNK_CHARS = 512
MAX_CHUNK_CHARS = 8192

# A pair of distinct characters repeated seven positions later, which occurs occasionally in any writing system.
_ANCHOR = r"(.)(?!\1)(.).{5}\1\2"
_ANCHOR_CHARS = 9

_DIGEST_BYTES = 32
_RESULT_COLUMNS = ("document", "keep_id", "group_size", "kept")


def split_content_defined_chunks(text: Column) -> Column:
    """Split ``text`` into chunks, each ending at the first line ending after ``MIN_CHUNK_CHARS``.

    If there is none within ``MAX_CHUNK_CHARS``, fall back to the first anchor, then to the maximum length.
    Boundaries depend on content, so chunks resynchronize soon after a local difference between texts.
    """
    max_extra = MAX_CHUNK_CHARS - MIN_CHUNK_CHARS
    endings = (
        rf"[^\n]{{0,{max_extra}}}+(?:\n|\z)",
        f".{{0,{max_extra - _ANCHOR_CHARS}}}?{_ANCHOR}",
        f".{{{max_extra}}}",
    )
    return F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{MIN_CHUNK_CHARS}}}+(?:{'|'.join(endings)})"), 0
    )


def chunk_id(chunk: Column, id_bytes: int) -> Column:
    return F.substring(F.unhex(F.sha2(chunk, 256)), 1, id_bytes)


def chunk_manifest(text: Column, id_bytes: int) -> Column:
    """Return a text's ordered chunk ids. Together with :func:`build_chunk_store`, they can reconstruct the text."""
    return F.transform(
        split_content_defined_chunks(text), lambda chunk: chunk_id(chunk, id_bytes)
    )


def build_chunk_store(docs: DataFrame, id_bytes: int) -> DataFrame:
    """Return each distinct ``chunk`` with its ``chunk_id``. Duplicates are combined map-side before the shuffle."""
    chunks = docs.select(
        F.explode(split_content_defined_chunks(text_or_empty())).alias("chunk")
    ).distinct()
    return chunks.withColumn("chunk_id", chunk_id(F.col("chunk"), id_bytes))


def find_collision_free_id_bytes(docs: DataFrame, id_bytes: int) -> int:
    """Double ``id_bytes`` until the corpus has no chunk id collisions, and return the result."""
    while (
        not build_chunk_store(docs, id_bytes)
        .groupBy("chunk_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        if id_bytes >= _DIGEST_BYTES:
            raise ValueError("two different chunks have the same SHA-256 digest")
        id_bytes *= 2
    return id_bytes


def find_exact_duplicates(
    docs: DataFrame, *, id_bytes: int = 16, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Group rows with identical text and mark the one with the largest ``doc_id`` as kept.

    Returns each row's ``document`` key, its group's retained ``keep_id``, the ``group_size`` in rows
    and a ``kept`` flag. Chunks are shuffled once for a byte-level check for id collisions. After that
    only manifests are shuffled, so equality never relies on a hash alone.

    Null and empty texts form one group, and null ids have the lowest priority. Rows with the same id and
    text each count toward the group size and get the same flag; rows that only share an id are unrelated.
    Long texts are compared in full, with their chunks distributed across tasks.
    """
    manifest = chunk_manifest(
        text_or_empty(), find_collision_free_id_bytes(docs, id_bytes)
    )
    df = stage(
        docs.select(
            pack_passthrough_columns(keep, _RESULT_COLUMNS),
            document_key().alias("document"),
            manifest.alias("recipe"),
        )
    )
    groups = stage(
        df.groupBy("recipe").agg(
            F.max("document").alias("keeper"), F.count("*").alias("group_size")
        )
    )
    return skew_aware_join(df, groups, "recipe").select(
        "carried.*",
        "document",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("document") == F.col("keeper")).alias("kept"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id, duplicate group size, ``kept`` flag and text digest for each document."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    groups = find_exact_duplicates(docs, keep=("doc_id", "text_sha256"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
