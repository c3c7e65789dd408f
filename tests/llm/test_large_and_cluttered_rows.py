"""Tests for texts larger than one block and passthrough columns that conflict with internal or output columns."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorhouse.llm.corpus import get_tokenizer_path
from sensorhouse.llm.decontamination import find_contamination
from sensorhouse.llm.exact_dedup import find_exact_duplicates
from sensorhouse.llm.pieces import PIECE_MODEL, encode_pieces
from sensorhouse.llm.pii import detect_pii
from sensorhouse.llm.pseudo_likelihood import fit_language_model, score_documents
from sensorhouse.llm.quality import fit_quality_model, score_quality
from sensorhouse.llm.simhash import find_near_duplicates
from sensorhouse.llm.token_counts import count_tokens
from sensorhouse.sources.tables import create_small_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_docs_with_conflicting_columns,
    documents,
    huge_text,
    random_text,
)

# A fake address, appended to the text so that an operator must read all of it to find the match.
PII_SUFFIX = " write to nobody@example.org"
PASSTHROUGH_COLUMNS = ("doc_id", *CONFLICTING_COLUMNS)


@pytest.fixture
def docs(spark):
    return make_docs_with_conflicting_columns(
        spark, [(1, huge_text() + PII_SUFFIX), (2, huge_text())]
    )


def collect_checked_values(df, value_col, overwritten_cols=()) -> list:
    """Return ``value_col`` for both rows, asserting that passthrough columns outside ``overwritten_cols`` are unchanged."""
    unchanged_cols = [
        name for name in CONFLICTING_COLUMNS if name not in overwritten_cols
    ]
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    table = df.withColumn("value", value_col).toArrow().sort_by("doc_id")
    assert table.select(unchanged_cols).to_pydict() == dict.fromkeys(
        unchanged_cols, ["s", None]
    )
    return table["value"].to_pylist()


def test_decontamination(spark, docs):
    result_df = find_contamination(
        docs,
        create_small_df(spark, "item_id long, text string", [(1, PII_SUFFIX)]),
        keep=PASSTHROUGH_COLUMNS,
    )
    assert collect_checked_values(
        result_df, F.col("n_hit"), ["spans", "N_HIT", "item_ids"]
    ) == [5, 0]


def test_piece_encoding(docs):
    end_offsets = collect_checked_values(
        encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), keep=PASSTHROUGH_COLUMNS),
        F.array_max("ends"),
        ["ids", "decoded"],
    )
    assert end_offsets == [
        len(huge_text().encode()) + len(PII_SUFFIX),
        len(huge_text().encode()),
    ]


def test_language_model(spark, docs):
    scored_df = score_documents(
        docs,
        fit_language_model(documents(spark, [(1, random_text(0, 50))])),
        keep=PASSTHROUGH_COLUMNS,
    )
    assert collect_checked_values(
        scored_df, F.col("n_tokens") - len(huge_text().split()), ["n_tokens"]
    ) == [7, 0]


def test_pii_detection(docs):
    assert collect_checked_values(
        detect_pii(docs, keep=PASSTHROUGH_COLUMNS), F.col("spans.kind"), ["spans"]
    ) == [["email"], []]


def test_quality(spark, docs):
    training_rows = [
        (
            n,
            (
                random_text(n, 200)
                if n % 2
                else random_text(n, 200).upper().replace(" ", "!! ")
            ),
        )
        for n in range(60)
    ]
    labels = create_small_df(
        spark, "doc_id long, quality int", [(n, n % 2) for n in range(60)]
    )
    scored_df = score_quality(
        docs,
        fit_quality_model(documents(spark, training_rows), labels),
        keep=PASSTHROUGH_COLUMNS,
    )
    assert collect_checked_values(scored_df, F.col("score") > 0.5, ["score"]) == [
        True,
        True,
    ]


def test_exact_duplicates(docs):
    assert collect_checked_values(
        find_exact_duplicates(docs, keep=PASSTHROUGH_COLUMNS),
        F.col("keep_id"),
        ["document", "kept"],
    ) == [1, 2]


def test_token_counts(docs):
    path = get_tokenizer_path("byte_bpe_50k.json")
    count_with_suffix, base_count = collect_checked_values(
        count_tokens(docs, path, keep=PASSTHROUGH_COLUMNS),
        F.col("n_tokens"),
        ["n_tokens"],
    )
    *line_encodings, suffix_encoding = Tokenizer.from_file(path).encode_batch(
        [*huge_text().splitlines(keepends=True), PII_SUFFIX]
    )
    assert (base_count, count_with_suffix - base_count) == (
        sum(map(len, line_encodings)),
        len(suffix_encoding),
    )


def test_near_duplicates(docs):
    clusters_df = find_near_duplicates(docs, keep=PASSTHROUGH_COLUMNS)
    assert collect_checked_values(
        clusters_df, F.col("component_id"), ["document", "fingerprint", "kept"]
    ) == [1, 1]
