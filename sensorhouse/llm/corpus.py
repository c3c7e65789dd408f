"""Corpus table readers, document keys and shared DataFrame helpers."""

import os
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a composite key of id and text hash that identifies a document despite null or duplicate ids.

    Rows that match on both fields are the same document. Keys are never null and sort by id, nulls first.
    """
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so ``name`` can contain special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_passthrough_columns(
    keep: Sequence[str], result_cols: Iterable[str]
) -> list[str]:
    """Return the columns in ``keep`` that are not overwritten by a result column."""
    reserved = {name.lower() for name in result_cols}
    return [name for name in keep if name.lower() not in reserved]


def pack_passthrough_columns(keep: Sequence[str], result_cols: Iterable[str]) -> Column:
    """Pack passthrough columns into a struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct(*map(quoted, get_passthrough_columns(keep, result_cols))).alias(
        "carried"
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name = f"_{name}"
    return name


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each :func:`document_key` in the ``document`` column of ``keys``.

    Duplicate rows are combined map-side before the texts are shuffled, and the join reuses that shuffle.
    """
    key_col = make_unique_column_name(docs, "document")
    # Any type mismatch, even in nullability, would make the join cast the key and shuffle again.
    deduped = docs.withColumn(
        key_col, document_key().cast(keys.schema["document"].dataType)
    ).dropDuplicates([key_col])
    return deduped.join(
        keys.select(F.col("document").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def filter_documents(
    docs: DataFrame, operator: Callable[..., DataFrame], condition: Column
) -> DataFrame:
    """Return the original rows of ``docs`` whose ``operator`` output satisfies ``condition``, without a shuffle."""
    other_cols = [name for name in docs.columns if name != "text"]
    annotated = operator(
        docs.select(pack_passthrough_columns(other_cols, ()), "text"),
        keep=("carried", "text"),
    )
    return (
        annotated.filter(condition)
        .select("carried.*", "text")
        .select(*map(quoted, docs.columns))
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint ``spans`` from ``text``. Their ``start`` and ``end`` are UTF-8 byte offsets."""

    def concat_remaining(text_bytes: Column) -> Column:
        parts = F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], F.length(text_bytes)),
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "")

    # Pass the bytes as a lambda argument so the text is cast once rather than once per span.
    return F.when(
        F.size(spans) > 0,
        F.transform(F.array(text.cast("binary")), concat_remaining)[0],
    ).otherwise(text)
