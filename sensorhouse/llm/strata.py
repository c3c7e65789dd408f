"""Build one shard of a length-stratified inverted index and run batched top-k queries against it.

A term's impact on a document depends only on its term frequency ``tf`` and the document's length
normaliser ``m``. Documents with the same ``m`` form a stratum. Within a stratum, a term's postings are
grouped into runs of equal ``tf`` in descending order, so all postings in a run share one impact and the
first run gives an upper bound for the rest.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sensorhouse.llm.blocks import (
    Words,
    bounds_of,
    group_ids_from_bounds,
    concat_ranges,
)

# Larger groups with the same normaliser are split into several strata to bound the cost of scoring each one.
STRATUM_DOCUMENTS = 512


class BM25Scoring(NamedTuple):
    """Fixed-point BM25, with ``k1`` in tenths and ``b`` in percent. Sums are exact regardless of order."""

    k1_tenths: int = 8
    b_percent: int = 90

    def normalisers(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return the normaliser ``m`` for each document length in terms; it is 100 at the average length."""
        scaled_lengths = (
            self.b_percent * length * n_documents // max(n_terms, 1)
            for length in lengths.tolist()
        )
        return (
            100 - self.b_percent + np.fromiter(scaled_lengths, np.int64, len(lengths))
        )

    def impacts(self, tfs: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        return 10**9 * tfs // (1000 * tfs + self.k1_tenths * normalisers)


class Strata(NamedTuple):
    """Stratum ``s`` has normaliser ``normalisers[s]`` and contains documents ``bounds[s]:bounds[s + 1]``."""

    normalisers: np.ndarray
    bounds: np.ndarray


class Postings(NamedTuple):
    """Posting lists stored as runs, sorted by term, stratum and descending ``tf``.

    Term ``t`` has runs ``term_bounds[t]:term_bounds[t + 1]``. Runs are consecutive slices of ``members``
    with lengths given by ``sizes``. Each member is a document's offset within its stratum.
    """

    term_bounds: np.ndarray
    strata: np.ndarray
    tfs: np.ndarray
    sizes: np.ndarray
    members: np.ndarray


class Shard(NamedTuple):
    """An index shard. ``order`` holds the text indices sorted by stratum."""

    order: np.ndarray
    strata: Strata
    terms: pa.Array
    postings: Postings


class Hits(NamedTuple):
    """The top-scoring documents for each query, sorted by query and rank."""

    queries: np.ndarray
    documents: np.ndarray
    scores: np.ndarray


def build_shard(words: Words, normalisers: np.ndarray) -> Shard:
    order = np.argsort(normalisers, kind="stable")
    sorted_norms = normalisers[order]
    offset_in_stratum = (
        np.arange(len(order)) - np.searchsorted(sorted_norms, sorted_norms)
    ) % STRATUM_DOCUMENTS
    stratum_starts = np.flatnonzero(offset_in_stratum == 0)
    strata = Strata(sorted_norms[stratum_starts], np.append(stratum_starts, len(order)))

    occurrences = words.codes.astype(np.int64) * len(order) + np.repeat(
        np.argsort(order), np.diff(words.bounds)
    )
    term_doc_keys, tfs = np.unique(occurrences, return_counts=True)
    terms, documents = np.divmod(term_doc_keys, len(order))
    tf_limit = tfs.max(initial=0) + 1
    keys = (
        terms * len(stratum_starts) + group_ids_from_bounds(strata.bounds)[documents]
    ) * tf_limit + (tf_limit - tfs)
    posting_order = np.argsort(keys, kind="stable")
    run_bounds = _find_run_bounds(keys[posting_order])
    first_postings = posting_order[run_bounds[:-1]]
    postings = Postings(
        np.searchsorted(terms[first_postings], np.arange(len(words.distinct) + 1)),
        group_ids_from_bounds(strata.bounds)[documents[first_postings]],
        tfs[first_postings],
        np.diff(run_bounds),
        offset_in_stratum[documents[posting_order]],
    )
    return Shard(order, strata, words.distinct, postings)


class ShardSearch:
    """Ranks a shard's documents using corpus-wide term ``weights``, breaking ties by ``tie_ranks``."""

    def __init__(
        self,
        strata: Strata,
        postings: Postings,
        weights: np.ndarray,
        tie_ranks: np.ndarray,
        scoring: BM25Scoring,
    ):
        self.n_visits = 0
        self._strata = strata
        self._members = postings.members
        self._tie_ranks = tie_ranks
        n_strata = len(strata.normalisers)
        run_terms = group_ids_from_bounds(postings.term_bounds)
        impact_keys, run_impact_indices = np.unique(
            postings.tfs * n_strata + postings.strata, return_inverse=True
        )
        impacts = scoring.impacts(
            impact_keys // n_strata, strata.normalisers[impact_keys % n_strata]
        )
        run_scores = weights[run_terms] * impacts[run_impact_indices]
        self._gains = np.repeat(run_scores, postings.sizes)

        # A cell holds all runs for one (term, stratum) pair.
        cell_bounds = _find_run_bounds(run_terms * n_strata + postings.strata)
        self._cell_strata = postings.strata[cell_bounds[:-1]]
        self._cell_limits = run_scores[cell_bounds[:-1]]
        self._cell_postings = bounds_of(postings.sizes)[cell_bounds]
        self._term_cells = np.searchsorted(cell_bounds, postings.term_bounds)

    def best(self, queries: np.ndarray, terms: np.ndarray, top_k: int) -> Hits:
        """Return the ``top_k`` documents with a positive score per query; query ``queries[i]`` contains ``terms[i]``.

        A stratum's upper bound is the sum of each query term's maximum score in it. Each query visits strata
        in descending order of upper bound and terminates early once the bound falls below its k-th best score
        so far. All active queries advance in lockstep.
        """
        n_queries = queries.max(initial=0) + 1
        n_strata = len(self._strata.normalisers)
        n_cells = np.diff(self._term_cells)[terms]
        cell_queries = np.repeat(queries, n_cells)
        cells = concat_ranges(self._term_cells[terms], n_cells)
        slots = cell_queries * n_strata + self._cell_strata[cells]
        upper_bounds = np.zeros(n_queries * n_strata, np.int64)
        np.add.at(upper_bounds, slots, self._cell_limits[cells])
        visit_order = np.argsort(-upper_bounds.reshape(n_queries, n_strata), axis=1)
        cells = cells[np.argsort(slots)]
        slot_offsets = bounds_of(np.bincount(slots, minlength=len(upper_bounds)))

        hits = Hits(*np.zeros((3, 0), np.int64))
        thresholds = np.ones(n_queries, np.int64)
        active = np.arange(n_queries)
        for step in range(n_strata):
            active = active[
                upper_bounds[active * n_strata + visit_order[active, step]]
                >= thresholds[active]
            ]
            if not len(active):
                break
            active_slots = active * n_strata + visit_order[active, step]
            sizes = slot_offsets[active_slots + 1] - slot_offsets[active_slots]
            candidates = self._visit(
                active,
                visit_order[active, step],
                cells[concat_ranges(slot_offsets[active_slots], sizes)],
                sizes,
            )
            meets_threshold = candidates.scores >= thresholds[candidates.queries]
            hits, ranks = self._leading(
                Hits(
                    *map(
                        np.append,
                        hits,
                        (field[meets_threshold] for field in candidates),
                    )
                ),
                top_k,
            )
            thresholds[hits.queries[ranks == top_k - 1]] = hits.scores[
                ranks == top_k - 1
            ]
        return hits

    def _visit(
        self,
        queries: np.ndarray,
        strata: np.ndarray,
        cells: np.ndarray,
        n_cells: np.ndarray,
    ) -> Hits:
        """Score all documents in one stratum per query, using that query's ``n_cells`` cells in the stratum."""
        self.n_visits += len(queries)
        stratum_starts = self._strata.bounds[strata]
        sizes = self._strata.bounds[strata + 1] - stratum_starts
        n_postings = self._cell_postings[cells + 1] - self._cell_postings[cells]
        postings = concat_ranges(self._cell_postings[cells], n_postings)
        score_offsets = bounds_of(sizes)
        scores = np.zeros(score_offsets[-1], np.int64)
        score_indices = (
            np.repeat(np.repeat(score_offsets[:-1], n_cells), n_postings)
            + self._members[postings]
        )
        np.add.at(scores, score_indices, self._gains[postings])
        return Hits(
            np.repeat(queries, sizes), concat_ranges(stratum_starts, sizes), scores
        )

    def _leading(self, hits: Hits, top_k: int) -> tuple[Hits, np.ndarray]:
        order = np.lexsort(
            (self._tie_ranks[hits.documents], -hits.scores, hits.queries)
        )
        ranks = np.arange(len(order)) - np.searchsorted(
            hits.queries[order], hits.queries[order]
        )
        return (
            Hits(*(field[order[ranks < top_k]] for field in hits)),
            ranks[ranks < top_k],
        )


def _find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundaries of runs of equal consecutive values. Values must be non-negative."""
    return np.append(np.flatnonzero(np.diff(values, prepend=-1)), len(values))
