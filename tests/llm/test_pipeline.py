from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_with_conflicting_columns,
    huge_text,
    random_text,
    write_corpus,
)
from tests.support import to_multiset

CLEAN = [(n, random_text(n, 200)) for n in range(60)]
JUNK = [(n, random_text(n, 200).upper().replace(" ", "!! ")) for n in range(100, 140)]
LABELS = [(n, 1) for n, _ in CLEAN] + [(n, 0) for n, _ in JUNK]
BENCHMARK = [(1, random_text(-999, 15))]
ROWS = [*EDGE_CASE_ROWS, (3000, huge_text())]


def test_pipeline_removes_duplicate_contaminated_and_low_quality_documents(
    spark, tmp_path
):
    exact_duplicate = (200, CLEAN[0][1])
    near_duplicate = (201, CLEAN[1][1].capitalize())
    contaminated = 202, f"{random_text(202, 180)} {BENCHMARK[0][1]}"
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*CLEAN, *JUNK, exact_duplicate, near_duplicate, contaminated],
        BENCHMARK,
        LABELS,
    )
    result_df = corpus_pipeline.run(spark, corpus_dir).select("doc_id", "decoded")
    assert to_multiset(result_df) == Counter([*CLEAN[1:], exact_duplicate])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filters_preserve_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    docs = make_docs_with_conflicting_columns(spark, ROWS)
    filtered_df = stage(spark, docs, write_corpus(spark, tmp_path, [], BENCHMARK))
    # Deduplication drops two duplicates and two of the three empty texts; SimHash also treats blank text as empty.
    n_dropped = {"exact_dedup": 4, "simhash_near_dedup": 5}.get(name, 0)
    assert filtered_df.dtypes == docs.dtypes
    assert (
        to_multiset(filtered_df) <= to_multiset(docs)
        and to_multiset(filtered_df).total() == len(ROWS) - n_dropped
    )


def test_final_stage_encodes_edge_case_rows(spark, tmp_path):
    encoded_df = corpus_pipeline.encode_documents(
        spark, make_docs_with_conflicting_columns(spark, ROWS), str(tmp_path)
    )
    assert to_multiset(encoded_df.select("doc_id", "decoded")) == Counter(
        (n, (t or "").replace("▁", " ")) for n, t in ROWS
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
