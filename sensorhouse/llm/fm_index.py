"""An FM-index (Ferragina and Manzini, 2000) with vectorized queries."""

import numpy as np

from sensorhouse.llm.blocks import concat_ranges


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. ``symbols`` must be less than ``len(symbols)`` and end in a unique zero."""
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    prefix_len = 1
    while tied.size:
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * size + rank[np.minimum(suffixes + prefix_len, size - 1)]
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_len *= 2
    return suffix_array


class BitVector:
    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little").tobytes()
        self._words = np.frombuffer(packed + bytes(8 - len(packed) % 8), "<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._words[indices >> 6] & _bit_mask(indices) != 0

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each index."""
        return self._ones_before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & (_bit_mask(indices) - 1)
        )


def _bit_mask(indices: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (indices & 63).astype(np.uint64)


class WaveletTree:
    """A wavelet tree stored level by level, least significant bit first, so its leaves are in symbol order."""

    def __init__(self, symbols: np.ndarray):
        self._size, self._levels = len(symbols), []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_place(
        self, indices: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus the symbol's rank at each index.

        ``symbols`` defaults to the symbols stored at ``indices``.
        """
        for bit, level in enumerate(self._levels):
            is_set = level[indices] if symbols is None else symbols & (1 << bit) != 0
            n_ones = level.rank(indices)
            indices = np.where(is_set, level.n_zeros + n_ones, indices - n_ones)
        # A symbol with more bits than the tree has levels sorts after every stored symbol.
        return (
            indices
            if symbols is None
            else np.where(symbols >> len(self._levels), self._size, indices)
        )


class FMIndex:
    """Phrase index over positive symbols, with the suffix array sampled every ``sample_step`` text positions."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_step == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match. Each phrase is a zero-padded row of symbols."""
        candidates = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self._size)
        for column in phrases.T[::-1]:
            symbols = column[candidates]
            low, high = (
                np.where(symbols, self._preceding.sorted_place(end, symbols), end)
                for end in (low, high)
            )
            has_match = low < high
            candidates, low, high = (
                candidates[has_match],
                low[has_match],
                high[has_match],
            )
        return np.repeat(candidates, high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while pending.size:
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_place(rows[~is_sampled])
            steps += 1
        return positions
