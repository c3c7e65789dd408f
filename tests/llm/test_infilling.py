import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorhouse.llm.boundary_set import (
    CONTAINER_SPAN,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from sensorhouse.llm.infilling import (
    InfillConfig,
    fill_in_middle,
    infilling_digests,
    restore_text,
    find_unit_boundaries,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_docs_with_conflicting_columns,
    documents,
    huge_text,
    random_text,
    write_corpus,
)
from tests.support import to_multiset

UNIT_PATTERNS = {
    "word": r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}

# Texts with full or partial sentinel tokens, each repeated under enough IDs to sample every FIM format.
NEAR_SENTINELS = [
    (doc_id, text)
    for doc_id in range(40)
    for text in ("a <M> b", "P> < <S <P M> >", " é 😀 ")
]


def test_boundary_set_uses_smallest_container_and_selects_by_rank():
    samples = np.random.default_rng(0).random((2, CONTAINER_SPAN))
    runs = np.arange(CONTAINER_SPAN) % 1000 < 30
    full = np.ones(CONTAINER_SPAN, bool)
    empty = np.zeros(CONTAINER_SPAN, bool)
    mask = np.concatenate(
        [
            samples[0] < 0.01,
            empty,
            samples[1] < 0.1,
            runs,
            full,
            samples[0, :9001] < 0.5,
        ]
    )
    boundaries = BoundarySet(mask)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
    ]
    assert list(map(type, boundaries.containers)) == expected_types
    assert (
        list(map(boundaries.select, range(len(boundaries))))
        == np.flatnonzero(mask).tolist()
    )
    for rank in (-1, len(boundaries)):
        with pytest.raises(IndexError):
            boundaries.select(rank)


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_boundaries_are_unit_end_offsets_in_code_points(unit):
    for text in EDGE_CASE_TEXTS[1:-1]:
        boundaries = find_unit_boundaries(text.encode(), unit)
        expected = list(
            accumulate(map(len, re.findall(UNIT_PATTERNS[unit], text)), initial=0)
        )
        assert list(map(boundaries.select, range(len(boundaries)))) == expected


def test_matches_reference_sql_on_sample_corpus(spark, small_dir):
    assert assert_matches_sql(infilling_digests, spark, small_dir) > 0


def test_matches_reference_sql_on_edge_case_large_and_empty_inputs(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *NEAR_SENTINELS,
        *((doc_id, huge_text()) for doc_id in range(3)),
    ]
    assert assert_matches_sql(
        infilling_digests, spark, write_corpus(spark, tmp_path / "odd", rows)
    ) == len(rows)
    assert (
        assert_matches_sql(
            infilling_digests, spark, write_corpus(spark, tmp_path / "empty", [])
        )
        == 0
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_restores_original_text_from_fim_examples(spark, unit):
    rows = [*EDGE_CASE_ROWS, *NEAR_SENTINELS, (5, huge_text())]
    examples_df = fill_in_middle(
        documents(spark, rows), InfillConfig(percent=100, spm_percent=50, unit=unit)
    )
    actual_df = examples_df.select(
        "doc_id", restore_text(F.col("output"), F.col("form")), F.col("form") == "plain"
    )
    assert to_multiset(actual_df) == Counter(
        (doc_id, text or "", not text or "<M>" in text) for doc_id, text in rows
    )


def test_fim_formats_match_configured_rates_and_are_deterministic_per_seed(spark):
    docs_df = documents(
        spark, [(doc_id, random_text(doc_id, 9)) for doc_id in range(4000)]
    )
    examples = to_multiset(fill_in_middle(docs_df))
    rates = {
        form: count / 4000
        for form, count in Counter(row[2] for row in examples).items()
    }
    assert rates == pytest.approx({"plain": 0.5, "spm": 0.4, "psm": 0.1}, abs=0.03)
    assert (
        to_multiset(fill_in_middle(docs_df.repartition(3)))
        == examples
        != to_multiset(fill_in_middle(docs_df, InfillConfig(seed=1)))
    )


def test_output_columns_override_conflicting_passthrough_columns(spark):
    row = (
        fill_in_middle(
            make_docs_with_conflicting_columns(spark, [(1, "")]),
            keep=CONFLICTING_COLUMNS,
        )
        .first()
        .asDict()
    )
    assert {name: row[name] for name in CONFLICTING_COLUMNS} == dict.fromkeys(
        CONFLICTING_COLUMNS, "s"
    ) | {"form": "plain"}
