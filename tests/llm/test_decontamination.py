import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sensorhouse.llm.corpus import remove_spans, read_benchmark, read_documents
from sensorhouse.llm.decontamination import benchmark_contamination, find_contamination
from sensorhouse.llm.fm_index import FMIndex, build_suffix_array
from sensorhouse.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_with_conflicting_columns,
    documents,
    random_text,
    write_corpus,
)
from tests.support import to_multiset

BENCHMARK_WORDS = random_text(1, 30).split()
BENCHMARK = [
    (9, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[:12])),
    (10, "two words"),
    (11, "again " * 10),
    (11, "again " * 10),
    (12, "..."),
    (13, None),
    (None, "x"),
]
ROWS = [
    (1, f"Before, {' '.join(BENCHMARK_WORDS[:10]).upper().replace('É', 'é')}; after"),
    (2, " ".join(BENCHMARK_WORDS[:9])),
    (3, " ".join(BENCHMARK_WORDS[9:])),
    (4, "\n".join([*BENCHMARK_WORDS[:11], "gap", *BENCHMARK_WORDS[15:]])),
    *EDGE_CASE_ROWS,
]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_decontamination(rows, benchmark) -> Counter:
    ngram_index = {}
    for item_id, text in benchmark:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    expected = Counter()
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        ] += 1
    return expected


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=3, max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
@example(text=[1, 1, 1], phrase=[2])
@example(text=[1, 1, 1], phrase=[3, 1])
def test_fm_index_matches_linear_scan(text, phrase):
    terminated = [*text, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    _, starts = FMIndex(np.array(text), sample_step=5).find(np.array([[*phrase, 0]]))
    assert sorted(starts) == [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


def test_contamination_matches_reference_on_sample_corpus(spark, small_dir):
    rows = read_documents(spark, small_dir).select("doc_id", "text").collect()
    expected = reference_decontamination(
        rows, read_benchmark(spark, small_dir).collect()
    )
    assert to_multiset(benchmark_contamination(spark, small_dir)) == expected
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize(
    "rows, benchmark",
    [(ROWS, BENCHMARK), (ROWS, []), ([], BENCHMARK), ([(1, None)], BENCHMARK)],
)
def test_contamination_matches_reference_on_edge_cases_and_empty_tables(
    spark, tmp_path, rows, benchmark
):
    actual_df = benchmark_contamination(
        spark, write_corpus(spark, tmp_path, rows, benchmark)
    )
    assert to_multiset(actual_df) == reference_decontamination(rows, benchmark)


def test_sharding_corpus_and_benchmark_does_not_change_results(spark):
    docs_df = make_docs_with_conflicting_columns(spark, ROWS)
    benchmark_df = create_small_df(spark, "item_id long, text string", BENCHMARK)
    unsharded = find_contamination(docs_df, benchmark_df).collect()
    sharded = find_contamination(
        docs_df, benchmark_df, shard_bytes=1, benchmark_bytes=120
    ).collect()
    assert sorted(sharded, key=repr) == sorted(unsharded, key=repr)


def test_remove_spans_strips_contaminated_passages(spark):
    benchmark_df = create_small_df(
        spark, "item_id string, text string", [("q", "né à X")]
    )
    docs_df = documents(spark, [(1, "Où? né, à x; né à X! et né à x")])
    actual_df = find_contamination(docs_df, benchmark_df, keep=["text"])
    assert actual_df.select(
        remove_spans(actual_df.text, actual_df.spans), "item_ids"
    ).first() == ("Où? ! et ", ["q"])
