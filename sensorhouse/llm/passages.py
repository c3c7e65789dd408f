"""Split texts into segments for passage deduplication: paragraphs, short-line groups and minimizer spans."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorhouse.llm.blocks import NOT_WHITE_SPACE, TextBlock, bounds_of
from sensorhouse.llm.minhash import (
    WordHashes,
    compute_band_keys,
    tune_bands,
    find_window_minimizers,
)

# PARAGRAPH is a line or a whole run of short lines, and GROUP is part of such a run.
# STRETCH is a span of consecutive windows sharing a minimizer, and ECHO is a duplicate of the preceding span.
PARAGRAPH, GROUP, STRETCH, ECHO = range(4)


class PassageDedupConfig(NamedTuple):
    """Passage deduplication settings.

    Exact duplicates of at least ``least_words`` words are always found; lines with fewer words count as short.
    Each short line starts a group of ``group_words`` words, long enough to remain similar after one edit.
    ``seed_words`` only affects cost: shorter minimizers produce fewer keys but more chance matches.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.995
    least_words: int = 40
    group_words: int = 50
    seed_words: int = 12


class PassageSegments:
    """The segments of a text block and their candidate-matching keys.

    Segment ``i`` has kind ``kinds[i]`` and spans the words from ``firsts[i]`` to ``ends[i]``.
    Key ``keys[j]`` belongs to segment ``holders[j]``. Paragraphs and groups are keyed by their MinHash
    bands, and minimizer spans by the hash of their minimizer.
    """

    def __init__(self, block: TextBlock, config: PassageDedupConfig):
        self.words = block.words(NOT_WHITE_SPACE)
        self._rules = config
        self._hashes, self._word_owners = WordHashes(self.words), self.words.owners()
        minhash_segments = self._paragraphs(block)
        minimizer_segments = self._stretches()
        self.firsts, self.ends, self.kinds, keys = map(
            np.append, minhash_segments, minimizer_segments
        )
        n_minhash_segments, n_bands = minhash_segments[-1].shape
        self.keys = keys.view(np.int64)
        self.holders = np.append(
            np.repeat(np.arange(n_minhash_segments), n_bands),
            np.arange(n_minhash_segments, len(self.firsts)),
        )
        self.owners = self._word_owners[self.firsts]

    def distinct_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one index into ``keys`` per distinct key, and all indices of keys repeated within the block.

        Overlapping paragraphs and groups share keys without duplicating text, so they do not count as repeats.
        """
        order = np.argsort(self.keys)
        key_starts = np.flatnonzero(
            np.diff(self.keys[order], prepend=~self.keys[order[:1]])
        )
        segment_ids = self.holders[order]
        overlap_ends = np.where(self.kinds < STRETCH, self.ends, self.firsts + 1)
        is_repeated = np.maximum.reduceat(
            self.firsts[segment_ids], key_starts
        ) >= np.minimum.reduceat(overlap_ends[segment_ids], key_starts)
        return (
            order[key_starts],
            order[np.repeat(is_repeated, np.diff(key_starts, append=len(order)))],
        )

    def plain_text(self) -> tuple[bytes, np.ndarray]:
        """Return the block's words joined by single spaces, and each word's offset in the result."""
        word_bytes = self.words.distinct.take(self.words.codes)
        all_words = pa.LargeListArray.from_arrays([0, len(word_bytes)], word_bytes)
        joined = pc.binary_join(all_words, pa.scalar(b" ", word_bytes.type))
        return joined[0].as_py(), bounds_of(self.words.ends - self.words.starts + 1)

    def _paragraphs(self, block: TextBlock) -> tuple[np.ndarray, ...]:
        words, config = self.words, self._rules
        newline_offsets = np.flatnonzero(
            np.frombuffer(block.data, np.uint8) == ord("\n")
        )
        line_bounds = np.union1d(
            words.bounds, np.searchsorted(words.starts, newline_offsets)
        )
        is_long = np.diff(line_bounds) >= config.least_words
        run_bounds = np.unique(
            np.concatenate(
                [words.bounds, line_bounds[:-1][is_long], line_bounds[1:][is_long]]
            )
        )

        group_starts = line_bounds[:-1][~is_long]
        group_starts = group_starts[
            group_starts + config.group_words
            <= run_bounds[np.searchsorted(run_bounds, group_starts, "right")]
        ]
        groups = np.stack(
            [
                group_starts,
                line_bounds[
                    np.searchsorted(line_bounds, group_starts + config.group_words)
                ],
            ],
            axis=1,
        )
        paragraphs = np.concatenate(
            [
                np.stack([bounds[:-1], bounds[1:]], axis=1)
                for bounds in (line_bounds, run_bounds)
            ]
        )
        spans, first_indices = np.unique(
            np.concatenate([paragraphs, groups]), axis=0, return_index=True
        )
        has_shingle = spans[:, 1] - spans[:, 0] >= config.shingle_words
        (starts, ends), kinds = spans[has_shingle].T, np.where(
            first_indices[has_shingle] < len(paragraphs), PARAGRAPH, GROUP
        )
        banding = tune_bands(config.similarity, config.recall)
        return (
            starts,
            ends,
            kinds,
            compute_band_keys(
                *self._hashes.shingles(starts, ends, config.shingle_words), banding
            ),
        )

    def _stretches(self) -> tuple[np.ndarray, ...]:
        text_indices = self._word_owners
        window_words = self._rules.least_words
        seed_words = self._rules.seed_words
        minimizers = find_window_minimizers(
            self._hashes, len(text_indices), window_words, seed_words
        )
        window_starts = np.flatnonzero(
            text_indices[: len(minimizers)] == text_indices[window_words - 1 :]
        )
        bounds = np.append(
            np.flatnonzero(np.diff(minimizers[window_starts], prepend=-1)),
            len(window_starts),
        )
        starts = window_starts[bounds[:-1]]
        ends = window_starts[bounds[1:] - 1] + window_words
        keys = self._hashes(minimizers[starts], minimizers[starts] + seed_words)
        lengths = ends - starts

        duplicates = 1 + np.flatnonzero(
            (keys[1:] == keys[:-1])
            & (lengths[1:] == lengths[:-1])
            & (starts[1:] < ends[:-1])
        )
        for offset in range(lengths[duplicates].max(initial=0)):
            clamped = np.minimum(offset, lengths[duplicates] - 1)
            duplicates = duplicates[
                self.words.codes[starts[duplicates] + clamped]
                == self.words.codes[starts[duplicates - 1] + clamped]
            ]
        kinds = np.full(len(starts), STRETCH)
        kinds[duplicates] = ECHO
        # Periodic text produces one ECHO span per period, so merge consecutive ones into a single segment.
        is_segment_start = (kinds == STRETCH) | (np.roll(kinds, 1) == STRETCH)
        return (
            starts[is_segment_start],
            ends[np.roll(is_segment_start, -1)],
            kinds[is_segment_start],
            keys[is_segment_start],
        )
