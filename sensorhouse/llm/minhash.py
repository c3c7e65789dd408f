"""Hashing of word sequences: shingles, MinHash LSH bands, window minimizers and exact Jaccard similarity."""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorhouse.llm.blocks import (
    Words,
    bounds_of,
    group_ids_from_bounds,
    concat_ranges,
)

_BASE = 0x9E3779B97F4A7C15
_SHARED_COLUMNS = 8192
_FEW_PAIRS = 64


class Banding(NamedTuple):
    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_bands(similarity: float, recall: float, max_hashes: int = 64) -> Banding:
    """Return the most selective banding that reaches ``recall`` at ``similarity`` within ``max_hashes`` hashes."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(similarity) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
    )


class WordHashes:
    """Polynomial rolling hash over a block's words that hashes any range in constant time."""

    def __init__(self, words: Words):
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(words.codes) + 1, base, np.uint64))
            for base in (_BASE, pow(_BASE, -1, 2**64))
        )
        self._sums = np.cumsum(
            np.append(np.uint64(0), words.distinct_hashes()[words.codes] * powers[:-1])
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-range bounds and the shingle hashes. Each range must have at least ``size`` words."""
        counts = ends - starts - size + 1
        shingle_starts = concat_ranges(starts, counts)
        return bounds_of(counts), self(shingle_starts, shingle_starts + size)


def compute_band_keys(
    bounds: np.ndarray, shingles: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one row of LSH keys per shingle set. Each key hashes a band's index and its MinHash values."""
    multipliers = _mix64(np.arange(1, math.prod(banding) + 1, dtype=np.uint64)) | 1
    keys = np.tile(np.arange(banding.bands, dtype=np.uint64), (len(bounds) - 1, 1))
    for hash_index, multiplier in enumerate(multipliers):
        band = hash_index // banding.rows
        keys[:, band] = _mix64(
            keys[:, band] ^ np.minimum.reduceat(shingles * multiplier, bounds[:-1])
        )
    return keys


def find_window_minimizers(
    hashes: WordHashes, n_words: int, window_words: int, seed_words: int
) -> np.ndarray:
    """Return the start of each sliding window's minimizer (winnowing; Schleimer, Wilkerson and Aiken, 2003).

    A window's minimizer is its ``seed_words``-word shingle with the smallest hash, the leftmost on ties.
    Identical windows therefore have the same minimizer in any context, and adjacent windows usually share one.
    """
    if n_words < window_words:
        return np.zeros(0, np.int64)
    starts = np.arange(n_words - seed_words + 1)
    shingles_per_window = window_words - seed_words + 1
    minima = hashes(starts, starts + seed_words) >> 32 << 32 | starts.astype(np.uint64)
    width = 1
    while step := min(width, shingles_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & 2**32 - 1).astype(np.int64)


def jaccard_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the exact Jaccard similarity between every set in ``left`` and every set in ``right``."""
    sizes = [side.value_lengths().to_numpy() for side in (left, right)]
    count_intersections = (
        _count_intersections_pairwise
        if len(left) * len(right) <= _FEW_PAIRS
        else _count_intersections_matmul
    )
    intersections = count_intersections(
        [side.flatten().to_numpy() for side in (left, right)],
        list(map(bounds_of, sizes)),
    )
    return intersections / (sizes[0][:, None] + sizes[1] - intersections)


def _count_intersections_pairwise(
    values: list[np.ndarray], bounds: list[np.ndarray]
) -> np.ndarray:
    left, right = (
        [set(side[start:end].tolist()) for start, end in pairwise(offsets)]
        for side, offsets in zip(values, bounds, strict=True)
    )
    return np.array([[len(a & b) for b in right] for a in left])


def _count_intersections_matmul(
    values: list[np.ndarray], bounds: list[np.ndarray]
) -> np.ndarray:
    """Count intersections by multiplying indicator matrices with one row per set and one column per shared value."""
    shared = np.intersect1d(*(pc.unique(side) for side in values), assume_unique=True)
    columns = [
        np.asarray(pc.index_in(side, pa.array(shared)).fill_null(-1)) for side in values
    ]
    intersections = np.zeros([len(offsets) - 1 for offsets in bounds])
    for chunk_start in range(0, len(shared), _SHARED_COLUMNS):
        indicators = [
            np.zeros((n_sets, min(_SHARED_COLUMNS, len(shared))), np.float32)
            for n_sets in intersections.shape
        ]
        for matrix, offsets, column in zip(indicators, bounds, columns, strict=True):
            in_chunk = (column >= chunk_start) & (
                column < chunk_start + _SHARED_COLUMNS
            )
            matrix[
                group_ids_from_bounds(offsets)[in_chunk], column[in_chunk] - chunk_start
            ] = 1
        intersections += indicators[0] @ indicators[1].T
    return intersections


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
