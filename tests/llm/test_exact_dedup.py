from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sensorhouse.llm.corpus import (
    select_documents_by_key,
    read_documents,
    text_or_empty,
)
from sensorhouse.llm.exact_dedup import (
    MAX_CHUNK_CHARS,
    build_chunk_store,
    split_content_defined_chunks,
    exact_duplicate_groups,
    find_exact_duplicates,
    chunk_manifest,
    find_collision_free_id_bytes,
)
from sensorhouse.sources.staging import stage
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_docs_with_conflicting_columns,
    documents,
    random_text,
    write_corpus,
)
from tests.support import to_multiset


def reference_exact_dedup(rows) -> Counter:
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = Counter()
    for text, group in ids_by_text.items():
        keep_id = max((doc_id for doc_id in group if doc_id is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, keep_id, len(group), doc_id == keep_id, digest) for doc_id in group
        )
    return expected


def test_duplicate_groups_match_reference_on_sample_corpus(spark, small_dir):
    rows = read_documents(spark, small_dir).select("doc_id", "text").collect()
    assert to_multiset(
        exact_duplicate_groups(spark, small_dir)
    ) == reference_exact_dedup(rows)


@pytest.mark.parametrize("n_copies", [None, 500])
def test_duplicate_groups_on_edge_cases_and_empty_tables_without_broadcast_joins(
    hostile, tmp_path, n_copies
):
    first = random_text(1, 200) + "\n"
    second = random_text(2, 200) + "\n"
    rows = [
        *EDGE_CASE_ROWS,
        (-1, first + second),
        (-2, second + first),
        (-3, EDGE_CASE_TEXTS[-1] + " "),
        (-4, "two words"),
    ]
    rows = [*rows, *enumerate([first] * n_copies)] if n_copies else []
    assert to_multiset(
        exact_duplicate_groups(hostile, write_corpus(hostile, tmp_path, rows))
    ) == reference_exact_dedup(rows)


def test_widens_ids_on_hash_collision(spark):
    docs_df = make_docs_with_conflicting_columns(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(300)]
    )
    assert find_collision_free_id_bytes(docs_df, 1) > 1
    assert to_multiset(
        find_exact_duplicates(docs_df, id_bytes=1).select("group_size", "kept")
    ) == {(1, True): 300}


def test_selecting_deduplicated_docs_shuffles_text_once_without_python_udfs(
    hostile, tiny_dir
):
    docs_df = read_documents(hostile, tiny_dir)
    deduplicated_df = stage(find_exact_duplicates(docs_df).filter("kept"))
    plan = (
        select_documents_by_key(docs_df, deduplicated_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 2 and "Python" not in plan


def test_reconstructs_texts_from_manifests_and_chunk_store(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    store = {
        bytes(key): chunk for chunk, key in build_chunk_store(docs_df, 16).collect()
    }
    for text, keys in docs_df.select(
        text_or_empty(), chunk_manifest(text_or_empty(), 16)
    ).collect():
        assert "".join(store[bytes(key)] for key in keys) == text
    assert max(map(len, store.values())) == MAX_CHUNK_CHARS


def test_insertion_changes_few_chunks(spark):
    docs_df = documents(
        spark, [(1, EDGE_CASE_TEXTS[-1]), (2, "inserted " + EDGE_CASE_TEXTS[-1])]
    )
    before, after = (
        set(chunks)
        for (chunks,) in docs_df.select(
            split_content_defined_chunks(F.col("text"))
        ).collect()
    )
    assert len(before) > 100 and len(before - after) <= 3


@pytest.mark.parametrize("shift", [0, 0x4E00, 0x1F300])
def test_insertion_into_long_line_changes_few_chunks_across_unicode_ranges(
    spark, shift
):
    line = "".join(chr(ord(char) + shift) for char in random_text(0, 20_000))
    docs_df = documents(spark, [(1, line), (2, "x" + line), (3, "x" * 300 + line)])
    before, *variants = (
        row[0]
        for row in docs_df.orderBy("doc_id")
        .select(split_content_defined_chunks(F.col("text")))
        .collect()
    )
    assert "".join(before) == line and len(before) > 100
    assert all(len(set(before) - set(after)) <= len(before) // 10 for after in variants)
