"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, processes all rows of ``docs`` and reads any other tables
from ``sf_dir``. All stages but the last return the retained rows with every column unchanged. Null
text is treated as empty, other nulls pass through, and empty input produces empty output. Each text
is processed whole by a single task, so task memory grows with text length. Extra columns may have
any name, including that of a stage's intermediate or output column; they pass through every stage
except the last, which ignores them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.llm.corpus import (
    filter_documents,
    select_documents_by_key,
    read_benchmark,
    read_documents,
    read_labels,
    get_tokenizer_path,
)
from sensorhouse.llm.decontamination import find_contamination
from sensorhouse.llm.exact_dedup import find_exact_duplicates
from sensorhouse.llm.pieces import PIECE_MODEL, encode_pieces
from sensorhouse.llm.quality import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    is_held_out,
    score_quality,
)
from sensorhouse.llm.simhash import find_near_duplicates
from sensorhouse.sources.staging import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that score below the quality threshold.

    Duplicate rows get the same outcome. If there are no labels, all rows are kept.
    """
    model = fit_quality_model(docs, read_labels(spark, sf_dir).filter(~is_held_out()))
    return filter_documents(
        docs, partial(score_quality, model=model), F.col("score") >= QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Identical rows collapse to one."""
    return select_documents_by_key(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Identical rows collapse to one."""
    return select_documents_by_key(
        docs, find_near_duplicates(docs, shingle_words=4, max_distance=4).filter("kept")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share an n-gram with a benchmark item. Duplicate rows get the same outcome."""
    benchmark = read_benchmark(spark, sf_dir)
    return filter_documents(
        docs, partial(find_contamination, benchmark=benchmark), F.col("n_hit") == 0
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its ``doc_id``, token ``ids``, their byte spans and the decoded text.

    Duplicate rows are kept and encoded identically.
    """
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL)).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
