"""Score document quality with weighted k-nearest neighbours (k-NN) in a latent semantic space."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.llm.blocks import (
    NOT_WHITE_SPACE,
    TextBlock,
    Words,
    to_list_array,
    map_texts,
)
from sensorhouse.llm.corpus import read_documents, read_labels

QUALITY_THRESHOLD = 0.3

_WORD_TERMS = 256
_LEVELS = 16
_QUERY_ROWS = 256

# A word's shape is a bitmask of the character classes it contains; the highest bit covers all other ASCII.
_SHAPE_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,",
    b"!?",
    b"'\"-:;()",
)
_SHAPE_TERMS = 2 ** (len(_SHAPE_GROUPS) + 1)
_SHAPE_BITS = bytes(
    (
        next(
            (
                1 << bit
                for bit, char_class in enumerate(_SHAPE_GROUPS)
                if byte in char_class
            ),
            _SHAPE_TERMS // 2,
        )
        if byte < 0x80 and NOT_WHITE_SPACE[byte]
        else 0
    )
    for byte in range(256)
)


class QualityModel(NamedTuple):
    """A PCA projection into the latent space, with the unit vectors and labels of the training documents."""

    center: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def build_term_vectors(block: TextBlock) -> np.ndarray:
    """Build a term vector per text from hashed words, word shapes and lengths, word count and lexical diversity.

    Each term is weighted by the square root of its relative frequency, so long and short texts are comparable.
    """
    words = block.words(NOT_WHITE_SPACE)
    text_ids = words.owners()
    word_counts = np.diff(words.bounds)

    def compute_term_weights(terms: np.ndarray, n_terms: int) -> np.ndarray:
        counts = np.bincount(
            text_ids * n_terms + terms, minlength=len(block) * n_terms
        ).reshape(-1, n_terms)
        return np.sqrt(counts / np.maximum(word_counts, 1)[:, None])

    hashes = words.distinct_hashes()[words.codes]
    shapes = np.bitwise_or.reduceat(
        np.frombuffer(block.data.translate(_SHAPE_BITS), np.uint8), words.starts
    )
    feature_groups = (
        0.5
        * compute_term_weights((hashes % _WORD_TERMS).astype(np.int64), _WORD_TERMS),
        compute_term_weights(shapes, _SHAPE_TERMS),
        compute_term_weights(
            np.minimum(words.ends - words.starts, _LEVELS) - 1, _LEVELS
        ),
        0.5 * _soft_bin(np.log2(word_counts + 1) / _LEVELS),
        0.5 * _soft_bin(_distinct_ratio(words, text_ids, hashes)),
        _soft_bin(
            _distinct_ratio(
                words,
                text_ids,
                _hash_bigrams(_hash_bigrams(hashes, text_ids), text_ids),
            )
        ),
    )
    return np.hstack(feature_groups, dtype=np.float32)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    most_examples: int = 16_384,
    dimensions: int = 48,
) -> QualityModel:
    """Fit the latent space on at most ``most_examples`` labelled documents, sampled by id hash.

    ``labels`` has the columns ``doc_id`` and ``quality``. Rows with a null in either, or with no matching
    document, are ignored. Multiple labels for an id are averaged. If an id has multiple texts, only one is used.
    """
    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        most_examples
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")

    def extract_features(block: TextBlock) -> list:
        terms = build_term_vectors(block)
        return [
            to_list_array(np.arange(len(block) + 1) * terms.shape[1], terms.ravel())
        ]

    features = map_texts(
        examples, lambda: extract_features, "terms array<float>", ("doc_id", "label")
    )
    table = (
        features.groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not table.num_rows:
        return QualityModel(
            np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0)
        )
    terms = (
        table["terms"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    )
    center = terms.mean(axis=0)
    centered = terms - center
    axes = np.linalg.eigh((centered.T @ centered).astype(np.float64)).eigenvectors[
        :, -dimensions:
    ]
    return QualityModel(
        center,
        axes,
        _project_to_latent_space(terms, center, axes),
        table["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    neighbours: int = 15,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute a quality ``score`` from 0 to 1 for each row, using only its text.

    The score is the mean label of the nearest ``neighbours``, weighted by cosine similarity. The model,
    whose size is bounded by ``most_examples``, is broadcast and each block of documents is multiplied by
    all of its vectors, so the search is exact and needs no shuffle.

    All examples tied with the k-th neighbour are included. Null and empty texts are scored like any other.
    A text with no positive similarity to any example gets the mean label; with no examples, every score is 0.5.
    Long texts are not split across tasks, so task memory grows with text length.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return map_texts(
        docs,
        lambda: partial(_predict_knn_scores, model_broadcast, neighbours),
        "score double",
        keep,
    )


def is_held_out() -> Column:
    """Flag the 20% of ids whose labels are excluded from training. Null ids are unlabelled and never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(
        docs,
        fit_quality_model(docs, read_labels(spark, data_dir).filter(~is_held_out())),
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _predict_knn_scores(
    shared: Broadcast, neighbours: int, block: TextBlock
) -> list[np.ndarray]:
    model = QualityModel(*shared.value)
    if not len(model.labels):
        return [np.full(len(block), 0.5)]
    queries = _project_to_latent_space(
        build_term_vectors(block), model.center, model.axes
    )
    kth_index = max(len(model.labels) - neighbours, 0)
    scores = np.full(len(block), model.labels.mean())
    for start in range(0, len(block), _QUERY_ROWS):
        similarities = queries[start : start + _QUERY_ROWS] @ model.vectors.T
        kth_similarity = np.partition(similarities, kth_index, axis=1)[
            :, kth_index, None
        ]
        query_ids, example_ids = np.divmod(
            np.flatnonzero(similarities >= kth_similarity), len(model.labels)
        )
        weights = np.maximum(similarities[query_ids, example_ids], 0)
        weight_sums, label_sums = (
            np.bincount(query_ids, values)
            for values in (weights, weights * model.labels[example_ids])
        )
        np.divide(
            label_sums,
            weight_sums,
            out=scores[start : start + _QUERY_ROWS],
            where=weight_sums > 0,
        )
    return [scores.clip(0, 1).round(6)]


def _project_to_latent_space(
    terms: np.ndarray, center: np.ndarray, axes: np.ndarray
) -> np.ndarray:
    vectors = (terms - center) @ axes.astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _soft_bin(values: np.ndarray) -> np.ndarray:
    """Encode values in [0, 1] as weights over evenly spaced bins, so similar values have overlapping encodings."""
    distances = np.abs(values.clip(0, 1)[:, None] * (_LEVELS - 1) - np.arange(_LEVELS))
    return np.maximum(1 - distances / 3, 0) / 1.5


def _hash_bigrams(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Combine each hash with the previous hash in the same text."""
    return (
        hashes + np.roll(hashes, 1) * (np.diff(text_ids, prepend=-1) == 0) * 3
    ) * 0x9E3779B97F4A7C15


def _distinct_ratio(
    words: Words, text_ids: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the ratio of distinct hashes to total hashes for each text."""
    keys = np.sort(text_ids << 40 | (hashes >> 24).astype(np.int64))
    n_distinct = np.bincount(
        text_ids, np.diff(keys, prepend=-1) != 0, minlength=len(words.bounds) - 1
    )
    return n_distinct / np.maximum(np.diff(words.bounds), 1)
