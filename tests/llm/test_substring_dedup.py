import random
import re
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorhouse.llm import substring_dedup
from sensorhouse.llm.blocks import TextBlock
from sensorhouse.llm.corpus import read_documents
from sensorhouse.llm.minhash import jaccard_matrix, tune_bands
from sensorhouse.llm.passages import PARAGRAPH, PassageDedupConfig, PassageSegments
from sensorhouse.llm.substring_dedup import (
    documents_without_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_docs_with_conflicting_columns,
    brute_force_components,
    documents,
    huge_text,
    random_text,
    write_corpus,
)
from tests.support import assert_same_rows, to_multiset


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def replace_words(text: str, seed: int, positions) -> str:
    return " ".join(
        f"w{seed}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def wrap_text(text: str, width: int) -> str:
    words = text.split()
    return "\n".join(
        " ".join(words[start : start + width]) for start in range(0, len(words), width)
    )


def tokenize(text: str | None) -> tuple:
    return tuple((text or "").encode().lower().split())


def extract_comparison_spans(text: str) -> dict:
    """Map each word span compared as a shingle set to whether it is a whole line or a whole run of short lines."""
    line_offsets = accumulate(
        (len(tokenize(line)) for line in re.split("\n", text) if tokenize(line)),
        initial=0,
    )
    spans = {}
    for is_long, lines in groupby(
        pairwise(line_offsets), lambda line: line[1] - line[0] >= 40
    ):
        lines = list(lines)
        for start, _ in () if is_long else lines:
            spans |= {
                (start, end): False
                for end in [end for _, end in lines if end - start >= 50][:1]
            }
        spans |= dict.fromkeys(
            lines if is_long else [*lines, (lines[0][0], lines[-1][1])], True
        )
    return {
        span: is_whole
        for span, is_whole in sorted(spans.items())
        if span[1] - span[0] >= 5
    }


def reference_substring_dedup(rows) -> dict:
    """Return the words each document retains under the default config by comparing all windows and segment pairs."""
    seen = set()
    removed = {doc_id: set() for doc_id, _ in rows}
    occurrences = {}
    whole_segments = set()
    for doc_id, text in sorted(rows):
        words = tokenize(text)
        for start in range(len(words) - 39):
            removed[doc_id].update(
                range(start, start + 40) if words[start : start + 40] in seen else ()
            )
            seen.add(words[start : start + 40])
        for (start, end), is_whole in extract_comparison_spans(text or "").items():
            occurrences.setdefault(words[start:end], []).append((doc_id, start, end))
            whole_segments.update([words[start:end]] * is_whole)

    def overlaps(a, b):
        return a[0] == b[0] and a[1] < b[2] and b[1] < a[2]

    segments, edges = list(occurrences), set()
    shingle_sets = [
        set(zip(*(segment[offset:] for offset in range(5)))) for segment in segments
    ]
    for b, segment in enumerate(segments):
        similar = [
            a
            for a in range(b)
            if 9 * len(shingle_sets[a] & shingle_sets[b])
            >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
        ]
        similar = [
            a
            for a in similar
            if not overlaps(occurrences[segments[a]][0], occurrences[segment][0])
        ]
        edges.update(
            (a, b) for a in similar[: None if segment in whole_segments else 1]
        )
    components = brute_force_components(
        {node for edge in edges for node in edge},
        lambda a, b: (min(a, b), max(a, b)) in edges,
    )
    for index, segment in enumerate(segments):
        for occurrence in occurrences[segment]:
            if not overlaps(
                occurrence, occurrences[segments[components.get(index, index)]][0]
            ):
                removed[occurrence[0]].update(range(*occurrence[1:]))
    return {
        n: tuple(word for i, word in enumerate(tokenize(text)) if i not in removed[n])
        for n, text in rows
    }


def test_matches_brute_force_reference_on_injected_duplicates(spark, tiny_dir):
    rng = random.Random(0)
    source_texts = [random_text(n, 120) for n in range(6)]
    rows = [
        tuple(row)
        for row in read_documents(spark, tiny_dir).select("doc_id", "text").collect()
    ]
    for n in range(10_000, 10_150):
        start = rng.randrange(60)
        passage = " ".join(
            rng.choice(source_texts).split()[
                start : start + rng.choice([39, 40, 41, 49, 60, 120])
            ]
        )
        periodic_text = f"{random_text(n, rng.choice([1, 3, 29, 45]))} " * rng.choice(
            [1, 1, 2, 14, 41]
        )
        parts = [
            random_text(-n - 500, 30),
            replace_words(passage, n, rng.sample(range(200), 2)),
            periodic_text,
        ]
        rows.append(
            (
                n,
                rng.choice(" \n").join(
                    wrap_text(part, rng.choice([3, 10, 10, 999])) for part in parts
                ),
            )
        )
    expected = reference_substring_dedup(rows)
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert {row.doc_id: tokenize(row.text) for row in actual} == expected
    assert (
        100
        < sum(expected[doc_id] != tokenize(text) for doc_id, text in rows)
        < len(rows) - 100
    )


def test_measured_band_recall_at_the_threshold():
    # One edit in the middle of 49 words leaves 40 of 50 shingles shared: a Jaccard similarity of exactly 0.8.
    texts = [
        text
        for n in range(5000)
        for text in (random_text(n, 49), replace_words(random_text(n, 49), n, [24]))
    ]
    segments = PassageSegments(
        TextBlock(pa.record_batch({"text": texts})), PassageDedupConfig()
    )
    bands = segments.keys[segments.kinds[segments.holders] == PARAGRAPH].reshape(
        5000, 2, -1
    )
    assert (bands[:, 0] == bands[:, 1]).any(axis=1).mean() >= 0.99


def test_hash_collisions_do_not_remove_distinct_segments(spark, monkeypatch):
    def with_colliding_shingles(segments, size, keep):
        hashed_df = with_shingles(segments, size, keep)
        return (
            hashed_df.withColumn(
                "shingles", F.transform("shingles", lambda value: value % 2)
            )
            if size == 40
            else hashed_df
        )

    with_shingles = substring_dedup._with_shingles
    monkeypatch.setattr(substring_dedup, "_with_shingles", with_colliding_shingles)
    monkeypatch.setattr(
        substring_dedup, "_digest", lambda: {"digest": F.length("text") % 2}
    )
    rows = [
        (n, f"{random_text(n, 80)} {random_text(999, 39)} {random_text(100 + n, 80)}")
        for n in range(9)
    ]
    result_df = remove_repeated_passages(documents(spark, [*rows, (9, rows[0][1])]))
    assert dict(result_df.select("doc_id", "text").collect()) == dict(rows) | {9: ""}


def test_bands_meet_target_recall_and_reject_dissimilar_pairs():
    banding = tune_bands(0.8, 0.995)
    assert banding.recall(0.8) >= 0.995 and banding.recall(0.2) < 0.02
    with pytest.raises(ValueError):
        tune_bands(0.01, 0.995)


@pytest.mark.parametrize("few_pairs", [0, 64])
def test_jaccard_of_large_sets_is_exact(monkeypatch, few_pairs):
    monkeypatch.setattr("sensorhouse.llm.minhash._FEW_PAIRS", few_pairs)
    left = pa.array([[*range(20_000)], [1]])
    right = pa.array([[*range(10_000, 30_000)], [1, 2], [-1]])
    assert np.array_equal(
        jaccard_matrix(left, right), [[1 / 3, 2 / 20_000, 0], [0, 1 / 2, 0]]
    )


def test_detects_fifty_word_passages_at_any_offset(spark):
    rows = []
    for n in range(40):
        passage = random_text(n, 50)
        rows += [
            (2 * n, f"{random_text(100 + n, n)} {passage} {random_text(200 + n, 90)}")
        ]
        rows += [
            (
                2 * n + 1,
                f"{random_text(300 + n, 70)} {passage.replace(' ', chr(10), n % 4)} {random_text(400 + n, n)}",
            )
        ]
    short_match_rows = [
        (
            100 + n,
            f"{random_text(500 + n, 80)} {random_text(999, 39)} {random_text(600 + n, 80)}",
        )
        for n in range(5)
    ]
    texts = dict(rows + short_match_rows)
    for row in remove_repeated_passages(
        documents(spark, rows + short_match_rows)
    ).collect():
        assert row.has_repeat == (row.doc_id < 100)
        if row.has_repeat and row.doc_id % 2:
            ((start, end, source_id),), text_bytes = (
                row.removed_spans,
                texts[row.doc_id].encode(),
            )
            assert source_id == row.doc_id - 1 and row.n_removed_bytes == end - start
            assert " ".join(text_bytes[start:end].decode().split()) in random_text(
                source_id // 2, 50
            )
            assert row.text == (text_bytes[:start] + text_bytes[end:]).decode()
        else:
            assert (row.text, row.removed_spans) == (texts[row.doc_id], [])


def test_removes_entire_repeated_passage(spark):
    rows, expected = [], {}
    for n in range(20):
        words = random_text(n, 100 + n).split()
        # The second document contains part of the passage, and the third contains all of it.
        for copy_index, part in enumerate([words, words[n : n + 55], words]):
            doc_id = 3 * n + copy_index
            prefix = f"{random_text(100 + doc_id, 70)} <{doc_id} "
            suffix = f" {doc_id}> {random_text(200 + doc_id, 70)}"
            rows.append((doc_id, prefix + " ".join(part) + suffix))
            expected[doc_id] = prefix + suffix if copy_index else rows[-1][1]
    assert {
        row.doc_id: row.text
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    } == expected


def test_near_duplicate_paragraph_clusters_match_brute_force(hostile, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_CROWD_BLOCK", 8)
    rng = random.Random(0)
    base_text = random_text(0, 100)
    texts = {
        n: replace_words(
            base_text, n % 2, rng.sample(range(5, 100, 9), rng.randint(2, 5))
        )
        for n in range(90)
    }
    shingle_sets = {n: shingles(text) for n, text in texts.items()}
    expected = brute_force_components(
        set(texts),
        lambda a, b: len(shingle_sets[a] & shingle_sets[b])
        >= 0.8 * len(shingle_sets[a] | shingle_sets[b]),
    )

    # Use paragraph-length windows so that only MinHash can detect the near-duplicates.
    config = PassageDedupConfig(recall=0.999999, least_words=100)
    actual = remove_repeated_passages(
        documents(hostile, texts.items()), config
    ).collect()
    assert {
        row.doc_id: row.removed_spans[0].source_id if row.text == "" else row.doc_id
        for row in actual
    } == expected
    assert 5 < len(set(expected.values())) < 70


def test_short_lines_are_compared_individually_and_concatenated(spark):
    # One word in forty is edited, so no window matches exactly, and the line breaks differ.
    passage = random_text(0, 200)
    short_line = random_text(1, 15)
    copies = [
        wrap_text(passage, 8),
        wrap_text(replace_words(passage, 0, range(39, 200, 40)), 3),
        short_line,
        short_line,
    ]
    rows = [
        (n, f"{random_text(10 + n, 60)}\n{copy}\n{random_text(20 + n, 60)}")
        for n, copy in enumerate(copies)
    ]
    # This near-duplicate is embedded in a longer run of lines, each too short to contain a shingle.
    copies += [
        wrap_text(random_text(2, 60), 4),
        wrap_text(replace_words(random_text(2, 60), 0, [30]), 4),
    ]
    rows += [
        (
            n,
            f"{wrap_text(random_text(10 + n, 80), 4)}\n{copies[n]}\n{wrap_text(random_text(20 + n, 80), 4)}",
        )
        for n in (4, 5)
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == [
        text.replace(copies[n], "") if n % 2 else text for n, text in rows
    ]


def test_handles_edge_cases_huge_rows_intra_document_repeats_and_conflicting_columns(
    spark,
):
    intra_doc_passage = random_text(-5000, 80)
    shared_passage = random_text(-5001, 60)
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 1007]
    duplicate_cases = {
        (1, f"{intra_doc_passage}\n{intra_doc_passage}"): f"{intra_doc_passage}\n",
        (2, "again " * 500_000): "again  ",
        (3, huge_text()): huge_text(),
        (4, f"new {huge_text()}"): "",
        (None, shared_passage): shared_passage,
        (5, shared_passage): "",
    }
    docs_df = make_docs_with_conflicting_columns(
        spark, [*rows, *duplicate_cases, (5, shared_passage)]
    )
    result_df = remove_repeated_passages(
        docs_df, keep=("doc_id", "text", *CONFLICTING_COLUMNS)
    )
    assert result_df.columns[: len(CONFLICTING_COLUMNS) + 2] == [
        "doc_id",
        *CONFLICTING_COLUMNS,
        "text",
    ]
    expected = [
        *((n, text or "", False) for n, text in rows),
        *((n, retained, True) for (n, _), retained in duplicate_cases.items()),
    ]
    assert_same_rows(
        to_multiset(result_df.select("doc_id", "text", "has_repeat")),
        Counter([*expected, (5, "", True)]),
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        documents_without_repeated_passages(
            spark, write_corpus(spark, tmp_path, [])
        ).collect()
        == []
    )
