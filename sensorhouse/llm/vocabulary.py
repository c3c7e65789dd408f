"""Count the tokens in a corpus and map them to cells, the output buckets that a language model predicts.

Each of the most frequent tokens gets a dedicated cell. Other tokens are assigned a class by their last
two bytes and a slot within that class by their first two. Both use frequency-weighted quantile bins.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.llm.blocks import (
    WORDS_AND_MARKS,
    TextBlock,
    Words,
    summarise_partitions,
)
from sensorhouse.sources.staging import stage

OWN_TOKENS, N_SLOTS = 1024, 32
_SUFFIX_CLASSES = 8
N_CELLS = OWN_TOKENS + _SUFFIX_CLASSES * N_SLOTS

# Branching factors of the cell tree. The last top-level branch contains all shared cells.
BRANCHING = (N_CELLS // (_SUFFIX_CLASSES * N_SLOTS), _SUFFIX_CLASSES, N_SLOTS)


class Vocabulary(NamedTuple):
    """The sorted ``hashes`` of the most frequent tokens, with their ``ranks`` and ``counts``.

    ``ranks`` and ``counts`` have an extra entry for out-of-vocabulary tokens, which get a count of 1.
    """

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    ending_cuts: np.ndarray
    beginning_cuts: np.ndarray
    cell_totals: np.ndarray

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        # Search in sorted order so that memory access is sequential rather than random.
        order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.intp)
        indices[order] = np.searchsorted(self.hashes, hashes[order])
        return np.where(
            np.append(self.hashes, 0)[indices] == hashes, indices, len(self.hashes)
        )

    def cells(
        self, ranks: np.ndarray, suffixes: np.ndarray, prefixes: np.ndarray
    ) -> np.ndarray:
        classes = np.searchsorted(self.ending_cuts, suffixes)
        slots = np.searchsorted(self.beginning_cuts, prefixes)
        return np.where(
            ranks < OWN_TOKENS, ranks, OWN_TOKENS + classes * N_SLOTS + slots
        )


def extract_affixes(block: TextBlock, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct token's two-byte suffix and prefix as integers, with the outermost byte most significant."""
    data = np.frombuffer(block.data.lower(), np.uint8)
    token_indices = np.zeros(len(tokens.distinct), np.int64)
    token_indices[tokens.codes] = np.arange(len(tokens.codes))
    first = tokens.starts[token_indices]
    last = tokens.ends[token_indices] - 1
    offset_pairs = (last, np.maximum(last - 1, first)), (
        first,
        np.minimum(first + 1, last),
    )
    return tuple(
        data[outer].astype(np.int32) << 8 | data[inner] for outer, inner in offset_pairs
    )


def build_vocabulary(docs: DataFrame, vocab_size: int) -> tuple[Vocabulary, DataFrame]:
    """Return a vocabulary of the top ``vocab_size`` tokens and a DataFrame of every token's ``hash`` and count ``n``.

    Frequency ties are broken by ascending hash.
    """

    def count_partition_tokens(blocks: Iterator[TextBlock]) -> Iterator[tuple]:
        for block in blocks:
            tokens = block.words(WORDS_AND_MARKS)
            yield tokens.distinct_hashes().view(np.int64), *extract_affixes(
                block, tokens
            ), np.bincount(tokens.codes)

    token_counts = summarise_partitions(
        docs, count_partition_tokens, "hash long, ending int, beginning int, n long"
    )
    token_counts = stage(
        token_counts.groupBy("hash", "ending", "beginning").agg(F.sum("n").alias("n"))
    )
    top_tokens = (
        token_counts.orderBy(F.desc("n"), "hash")
        .limit(max(vocab_size, OWN_TOKENS))
        .select("hash", "n")
        .toArrow()
    )
    hashes = top_tokens["hash"].to_numpy()
    counts = top_tokens["n"].to_numpy()

    tail_tokens = token_counts.filter(
        f"hash NOT IN ({', '.join(map(str, hashes[:OWN_TOKENS]))})"
        if len(hashes)
        else "true"
    )
    bounds = {
        column: _compute_quantile_bounds(tail_tokens, column, n)
        for column, n in (("ending", _SUFFIX_CLASSES), ("beginning", N_SLOTS))
    }
    suffix_class, slot = (
        _range_index(column, values) for column, values in bounds.items()
    )
    # Add-one smoothing reserves probability mass in each shared cell for tokens not seen in the corpus.
    totals = np.where(np.arange(N_CELLS) < OWN_TOKENS, 1e-6, 1.0)
    totals[: len(counts[:OWN_TOKENS])] = counts[:OWN_TOKENS]
    for cell, total in (
        tail_tokens.groupBy(OWN_TOKENS + suffix_class * N_SLOTS + slot)
        .agg(F.sum("n"))
        .collect()
    ):
        totals[cell] += total
    ranks = np.argsort(hashes)
    top_tokens = (
        hashes[ranks],
        np.append(ranks, OWN_TOKENS),
        np.append(counts[ranks], 1),
    )
    return Vocabulary(*top_tokens, *bounds.values(), totals), token_counts.select(
        "hash", "n"
    )


def _compute_quantile_bounds(
    token_counts: DataFrame, column: str, n_bins: int
) -> np.ndarray:
    """Return the inclusive two-byte upper bound of each quantile bin except the last."""
    histogram = token_counts.groupBy(column).agg(F.sum("n").alias("n")).toArrow()
    cumulative_counts = np.cumsum(
        np.bincount(histogram[column].to_numpy(), histogram["n"].to_numpy(), 2**16)
    )
    return np.searchsorted(
        cumulative_counts, cumulative_counts[-1] * np.arange(1, n_bins) / n_bins
    )


def _range_index(column: str, bounds: np.ndarray) -> Column:
    return F.expr(" + ".join(f"int({column} > {bound})" for bound in bounds))
