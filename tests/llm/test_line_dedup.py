import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from sensorhouse.llm import line_dedup
from sensorhouse.llm.line_dedup import (
    documents_without_repeated_lines,
    remove_repeated_lines,
)
from sensorhouse.llm.suffix_array import find_deepest_lcp_intervals, rank_suffixes
from sensorhouse.sources.tables import create_small_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_docs_with_conflicting_columns,
    documents,
    huge_text,
    write_corpus,
)
from tests.support import to_multiset


def reference_line_dedup(rows, min_lines) -> Counter:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        lines, removed = re.findall(r"[^\n]+\n*|\n+", text or ""), set()
        for start in range(len(lines) - min_lines + 1):
            run = tuple(line.rstrip("\n") for line in lines[start : start + min_lines])
            removed.update(range(start, start + min_lines) if run in seen else ())
            seen.add(run)
        deduplicated[doc_id, text] = "".join(
            line for pos, line in enumerate(lines) if pos not in removed
        ), len(removed)
    return Counter((row[0], *deduplicated[row]) for row in rows)


def brute_force_repeated_runs(rows, min_lines) -> Counter:
    """Return each row's maximal repeated runs with their earliest source IDs, and its longest repeat length."""
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is not None, row[0]))
    lines = {
        row: [line.rstrip("\n") for line in re.findall(r"[^\n]+\n*|\n+", row[1] or "")]
        for row in sorted_rows
    }
    suffixes = [
        (row, pos, lines[row][pos:])
        for row in sorted_rows
        for pos in range(len(lines[row]))
    ]
    runs, longest = {row: [] for row in rows}, dict.fromkeys(rows, 0)
    for i, (row, pos, suffix) in enumerate(suffixes):
        prior_matches = [
            (len(commonprefix([suffix, s])), other)
            for other, _, s in suffixes[:i]
            if s[0] == suffix[0]
        ]
        prior_matches = [match for match in prior_matches if match[0] >= min_lines]
        for length, other in prior_matches:
            longest |= {doc: max(longest[doc], length) for doc in (row, other)}
        length, source = max(
            prior_matches, key=lambda match: match[0], default=(0, None)
        )
        if length and all(end < pos + length for _, end, _ in runs[row]):
            runs[row].append((pos, pos + length, source[0]))
    return Counter((row[0], tuple(runs[row]), longest[row]) for row in rows)


def test_suffix_order_and_lcp_match_brute_force(spark):
    strings = [
        "banana",
        "anana",
        "aaaaaaaaaaab",
        "aaaaaaaaaaa",
        "banana",
        "a",
        "an",
        "anan",
        "a" * 16,
    ]
    rows = [
        (n, pos, ord(s[pos]), len(s) - pos, len(s))
        for n, s in enumerate(strings)
        for pos in range(len(s))
    ]
    symbols = create_small_df(
        spark, "sequence int, position int, symbol long, length int, size int", rows
    )
    ranked = rank_suffixes(symbols)
    suffixes = {
        (n, pos): text[pos:]
        for n, text in enumerate(strings)
        for pos in range(len(text))
    }
    suffix_array = ranked.rows.orderBy("ranks").select("sequence", "position").collect()
    assert [suffixes[tuple(entry)] for entry in suffix_array] == sorted(
        suffixes.values()
    )

    intervals = find_deepest_lcp_intervals(ranked).collect()
    assert sorted(row.suffix for row in intervals) == list(suffixes)
    for suffix, source, lcp in intervals:
        prior_matches = [
            (len(commonprefix([suffixes[tuple(suffix)], s])), pos)
            for pos, s in suffixes.items()
            if pos < suffix
        ]
        assert (lcp, source) == max(
            [(0, None), *prior_matches], key=lambda match: match[0]
        )


def test_removes_later_duplicates_as_maximal_runs(spark):
    rows = [
        (3, "x\na\n\nb\nc\ny\nb\nc"),
        (1, "a\nb\nc\nd"),
        (2, "c\na\nz"),
        (4, "r\nr\nr\nr\n"),
    ]
    result = remove_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [(row.text, row.removed_runs, row.longest_repeat) for row in result] == [
        ("a\nb\nc\nd", [], 3),
        ("c\na\nz", [], 0),
        ("x\ny\n", [(1, 4, 1), (5, 7, 1)], 3),
        ("r\n", [(1, 4, 4)], 3),
    ]


@pytest.mark.parametrize("least_lines", [1, 3])
def test_random_and_edge_case_rows_without_broadcasts(hostile, least_lines):
    rng = random.Random(0)
    rows = [
        (n, "\n".join(rng.choices([*"aabc", "", f"own {n}"], k=rng.randint(1, 9))))
        for n in range(200)
    ]
    rows += [row for row in EDGE_CASE_ROWS if row[0] != 2001]
    result_df = remove_repeated_lines(
        make_docs_with_conflicting_columns(hostile, rows), least_lines=least_lines
    )
    assert to_multiset(
        result_df.select("doc_id", "text", "n_removed_lines")
    ) == reference_line_dedup(rows, least_lines)
    runs = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_runs)), row.longest_repeat)
        for row in result_df.collect()
    )
    assert runs == brute_force_repeated_runs(rows, least_lines)
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().sparkPlan().toString()
    )


def test_resolves_line_id_collisions_with_huge_texts_and_conflicting_columns(
    spark, monkeypatch
):
    original_line_id = line_dedup.line_id
    monkeypatch.setattr(
        line_dedup,
        "line_id",
        lambda line, n: original_line_id(F.length(line) if n == 1 else line, n),
    )
    huge_line = huge_text().replace("\n", " ")
    docs = make_docs_with_conflicting_columns(
        spark, [(1, f"a\n{huge_line}"), (2, f"b\n{huge_line}"), (3, huge_text())]
    )
    result_df = remove_repeated_lines(
        docs, least_lines=1, keep=("doc_id", "text", *CONFLICTING_COLUMNS)
    )
    assert result_df.columns[: len(CONFLICTING_COLUMNS) + 2] == [
        "doc_id",
        *CONFLICTING_COLUMNS,
        "text",
    ]
    assert dict(result_df.select("doc_id", F.length("text")).collect()) == {
        1: len(huge_line) + 2,
        2: 2,
        3: len(huge_line),
    }


def test_duplicate_runs_are_indexed_once_and_keep_earliest_source(spark, monkeypatch):
    suffix_array_stats = []

    def spy_rank_suffixes(symbols):
        ranked = rank_suffixes(symbols)
        suffix_array_stats.append((ranked.rows.count(), ranked.n_doublings))
        return ranked

    monkeypatch.setattr(line_dedup, "rank_suffixes", spy_rank_suffixes)
    long_text = "\n".join(f"line {n}" for n in range(70))
    rows = [
        (1, "a\nb\nc"),
        (2, "c"),
        (3, long_text),
        (4, long_text),
        *((n, f"own {n}\na\nb") for n in range(5, 105)),
    ]
    result = remove_repeated_lines(documents(spark, rows), least_lines=1).collect()
    runs = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_runs)), row.longest_repeat)
        for row in result
    )
    assert runs == brute_force_repeated_runs(rows, 1)
    assert suffix_array_stats == [(6, 2)]


def test_prefix_doubling_stops_when_no_ties_remain(spark):
    strings = ["abcdefghijklmnopq", "abcXefYhijZlmWopq"]
    rows = [
        (n, pos, ord(s[pos]), len(s) - pos, len(s))
        for n, s in enumerate(strings)
        for pos in range(len(s))
    ]
    ranked = rank_suffixes(
        create_small_df(
            spark, "sequence int, position int, symbol long, length int, size int", rows
        )
    )
    ranked_suffixes = [
        strings[row.sequence][row.position :]
        for row in ranked.rows.orderBy("ranks").collect()
    ]
    assert ranked.n_doublings == 2 and ranked_suffixes == sorted(
        strings[n][pos:] for n, pos, *_ in rows
    )
    intervals = find_deepest_lcp_intervals(ranked).orderBy("suffix").collect()
    assert "".join(str(row.lcp) for row in intervals) == "0" * 17 + "32102103210210321"


def test_different_texts_with_same_id_are_separate_documents(spark):
    result_df = remove_repeated_lines(
        documents(spark, [(1, "a\nb\nc"), (1, "a\nb\nd")])
    )
    assert sorted(row.n_removed_lines for row in result_df.collect()) == [0, 2]


def test_removes_single_duplicate_lines_from_corpus(spark, tmp_path):
    rows = [(1, "a\nfooter\nb"), (2, "c\nfooter\nd"), (3, "one line"), (4, "one line")]
    result = (
        documents_without_repeated_lines(spark, write_corpus(spark, tmp_path, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_runs) for row in result] == [
        ("a\nfooter\nb", []),
        ("c\nd", [(1, 2, 1)]),
        ("one line", []),
        ("", [(0, 1, 3)]),
    ]


def test_empty_table(spark, tmp_path):
    assert (
        documents_without_repeated_lines(
            spark, write_corpus(spark, tmp_path, [])
        ).collect()
        == []
    )
