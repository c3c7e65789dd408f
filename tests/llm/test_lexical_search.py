import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorhouse.llm import lexical_search
from sensorhouse.llm.blocks import LETTERS_AND_DIGITS, TextBlock
from sensorhouse.llm.lexical_search import benchmark_search_hits, build_index, search
from sensorhouse.llm.strata import (
    STRATUM_DOCUMENTS,
    BM25Scoring,
    ShardSearch,
    build_shard,
)
from sensorhouse.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_docs_with_conflicting_columns,
    documents,
    huge_text,
    write_corpus,
)
from tests.support import to_multiset


def skewed_text(seed: int, max_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"W{int(rng.paretovariate(0.5))}," for _ in range(rng.randint(0, max_words))
    )


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(rows, queries, scoring: BM25Scoring, top_k: int) -> Counter:
    docs = [(doc_id, count_terms(text)) for doc_id, text in rows if count_terms(text)]
    n_docs = len(docs)
    total_length = sum(tf.total() for _, tf in docs)
    doc_freq = Counter(term for _, tf in docs for term in tf)
    (k1, b), hits = scoring, Counter()
    for item_id, text in queries:
        scores = []
        for doc_id, tf in docs:
            length_norm = 100 - b + b * tf.total() * n_docs // total_length
            idfs = {
                t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[t] + 1)))
                for t in count_terms(text) & tf
            }
            score = sum(
                idf * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t, idf in idfs.items()
            )
            scores += [(-score, -math.inf if doc_id is None else doc_id, doc_id)] * (
                score > 0
            )
        hits.update(
            (item_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top_k], 1)
        )
    return hits


def make_shard(texts):
    words = TextBlock(pa.record_batch({"text": texts})).words(LETTERS_AND_DIGITS)
    lengths = np.diff(words.bounds)
    return build_shard(
        words, BM25Scoring().normalisers(lengths, len(texts), int(lengths.sum()))
    )


def test_postings_are_sorted_by_stratum_and_descending_term_frequency():
    order, strata, terms, postings = make_shard(
        ["a b b b", "a a", "a a a b", "A b", "a c"]
    )
    assert order.tolist() == [1, 3, 4, 0, 2] and terms.to_pylist() == [b"a", b"b", b"c"]
    assert (strata.normalisers.tolist(), strata.bounds.tolist()) == (
        [74, 138],
        [0, 3, 5],
    )
    term_a_runs = list(zip(postings.strata, postings.tfs, postings.sizes))[
        : postings.term_bounds[1]
    ]
    assert term_a_runs == [(0, 2, 1), (0, 1, 2), (1, 3, 1), (1, 1, 1)]
    assert postings.members[:5].tolist() == [0, 1, 2, 1, 0]


def test_score_bounds_prune_most_strata_without_changing_hits():
    _, strata, terms, postings = make_shard([skewed_text(n, 300) for n in range(1000)])
    query_term_ids = np.array(
        [terms.to_pylist().index(term) for term in (b"w1", b"w30", b"w70")]
    )

    def search_shard(top_k: int):
        searcher = ShardSearch(
            strata,
            postings,
            np.ones(len(terms), np.int64),
            np.arange(1000),
            BM25Scoring(),
        )
        return (
            searcher.best(
                np.zeros(3, np.int64), query_term_ids, top_k
            ).documents.tolist(),
            searcher.n_visits,
        )

    (top_hits, top_visits), (all_hits, all_visits) = search_shard(5), search_shard(1000)
    assert top_hits == all_hits[:5] and 5 * top_visits < all_visits


@pytest.mark.parametrize(
    "scoring, top",
    [(BM25Scoring(), 10), (BM25Scoring(12, 75), 3), (BM25Scoring(0, 0), 1)],
)
def test_search_matches_brute_force_across_shards_and_query_blocks(
    hostile, monkeypatch, scoring, top
):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BLOCK", 8)
    rows = [(n * 7919 % 500, skewed_text(n, 60)) for n in range(500)] + [
        (None, "w1 w2 w9")
    ] * 2
    queries = [(f"q{n}", skewed_text(1000 + n, 8)) for n in range(30)] + [
        (None, "w9"),
        ("unknown", "zzz"),
    ]
    index = build_index(
        make_docs_with_conflicting_columns(hostile, rows), scoring, shard_bytes=40_000
    )
    hits_df = search(
        index, create_small_df(hostile, "item_id string, text string", queries), top
    )
    assert index.shards().count() > 10
    assert to_multiset(hits_df) == brute_force_search(rows, queries, scoring, top)


def test_ties_between_duplicates_are_broken_by_id_across_strata(spark):
    rows = [(-n, "the same words") for n in range(3 * STRATUM_DOCUMENTS)] + [
        (n, "other") for n in range(1, 900)
    ]
    index = build_index(documents(spark, rows).coalesce(1))
    hits_df = search(
        index, create_small_df(spark, "item_id long, text string", [(1, "same")]), top=3
    )
    assert [row.doc_id for row in hits_df.orderBy("rank").collect()] == sorted(
        doc_id for doc_id, _ in rows
    )[:3]


def test_query_rows_are_merged_by_item_id_ignoring_extra_columns(spark):
    rows = [(1, "red"), (2, "blue"), (3, "red blue"), (4, "green")]
    queries = make_docs_with_conflicting_columns(
        spark, [(7, "red"), (7, "red"), (7, "BLUE")]
    ).withColumn("item_id", F.col("doc_id"))
    hits_df = search(build_index(documents(spark, rows)), queries)
    assert to_multiset(hits_df) == brute_force_search(
        rows, [(7, "red blue")], BM25Scoring(), 10
    )


def test_corpus_matches_reference_sql(spark, small_dir):
    assert assert_matches_sql(benchmark_search_hits, spark, small_dir) > 0


def test_edge_case_and_huge_rows_match_reference_sql(spark, tmp_path):
    items = [*enumerate([*EDGE_CASE_TEXTS, huge_text()]), (None, "two"), (3, "x")]
    corpus_dir = write_corpus(
        spark, tmp_path, [*EDGE_CASE_ROWS, (1, huge_text())], items
    )
    assert assert_matches_sql(benchmark_search_hits, spark, corpus_dir) > 0


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "...")], [(1, "a")])],
)
def test_empty_index_or_queries_return_no_hits(spark, tmp_path, docs, items):
    assert (
        benchmark_search_hits(
            spark, write_corpus(spark, tmp_path, docs, items)
        ).collect()
        == []
    )
