"""A Roaring-style compressed set of positions that supports select (k-th smallest member) queries.

Positions are grouped by their high bits, and each chunk of 65,536 is stored in the most compact
of three container types (Lemire, Ssi-Yan-Kai and Kaser, 2016).
"""

from bisect import bisect_right
from typing import NamedTuple

import numpy as np

CONTAINER_SPAN = 2**16


class ArrayContainer(NamedTuple):
    """Container for sparse chunks, using two bytes per member."""

    members: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.members[rank])


class BitmapContainer(NamedTuple):
    """Container for dense chunks of scattered members, using one bit per position in 64-bit words."""

    words: np.ndarray

    def select(self, rank: int) -> int:
        word_index, rank = _locate(np.bitwise_count(self.words), rank)
        word = int(self.words[word_index])
        for _ in range(rank):
            word &= word - 1
        return 64 * word_index + (word & -word).bit_length() - 1


class RunContainer(NamedTuple):
    """Run-length encoded container, using four bytes per run for its first and last positions."""

    firsts: np.ndarray
    lasts: np.ndarray

    def select(self, rank: int) -> int:
        run_index, rank = _locate(self.lasts.astype(np.int32) - self.firsts + 1, rank)
        return int(self.firsts[run_index]) + rank


Container = ArrayContainer | BitmapContainer | RunContainer


class BoundarySet:
    """Compressed set of the positions where ``mask`` is true."""

    def __init__(self, mask: np.ndarray):
        self.containers: list[Container] = []
        self._bases: list[int] = []
        self._members_before = [0]
        for base in range(0, len(mask), CONTAINER_SPAN):
            chunk = mask[base : base + CONTAINER_SPAN]
            if cardinality := int(np.count_nonzero(chunk)):
                self.containers.append(_build_smallest_container(chunk, cardinality))
                self._bases.append(base)
                self._members_before.append(self._members_before[-1] + cardinality)

    def __len__(self) -> int:
        return self._members_before[-1]

    def select(self, rank: int) -> int:
        """Return the member at zero-based ``rank``, finding its container by binary search on cumulative sizes."""
        if not 0 <= rank < len(self):
            raise IndexError(f"a set of {len(self)} has no member of rank {rank}")
        index = bisect_right(self._members_before, rank) - 1
        return self._bases[index] + self.containers[index].select(
            rank - self._members_before[index]
        )


def _build_smallest_container(mask: np.ndarray, cardinality: int) -> Container:
    n_runs = np.count_nonzero(mask[1:] > mask[:-1]) + int(mask[0])
    array_bytes = 2 * cardinality
    run_bytes = 4 * n_runs
    bitmap_bytes = CONTAINER_SPAN // 8
    if run_bytes < min(array_bytes, bitmap_bytes):
        run_bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        return RunContainer(
            run_bounds[::2].astype(np.uint16), (run_bounds[1::2] - 1).astype(np.uint16)
        )
    if array_bytes <= bitmap_bytes:
        return ArrayContainer(np.flatnonzero(mask).astype(np.uint16))
    bits = np.packbits(np.pad(mask, (0, CONTAINER_SPAN - len(mask))), bitorder="little")
    return BitmapContainer(bits.view("<u8"))


def _locate(sizes: np.ndarray, rank: int) -> tuple[int, int]:
    """Return the index of the group containing ``rank`` and the rank within it, given consecutive group ``sizes``."""
    ends = np.cumsum(sizes, dtype=np.int64)
    group_index = int(np.searchsorted(ends, rank, "right"))
    return group_index, rank - int(ends[group_index]) + int(sizes[group_index])
