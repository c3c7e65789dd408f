import hashlib
from collections import Counter

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorhouse.llm.byte_pairs import (
    RANK_FILE,
    SPLIT_PATTERN,
    byte_pair_digests,
    decode_byte_pairs,
    encode_byte_pairs,
    read_ranks,
    iter_safe_chunks,
)
from sensorhouse.llm.corpus import read_documents, get_tokenizer_path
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

EDGE_CASE_TEXT = (
    "it's we'LL 'll''s  a\n\n b \t 　c\x1c \x85 12ab3.5e 日本語。漢、<|endoftext|>  !  "
)


def reference_encoding(name: str = RANK_FILE) -> tiktoken.Encoding:
    ranks = read_ranks(get_tokenizer_path(name))
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    text=st.text(sorted(set(EDGE_CASE_TEXT)), max_size=40),
    chunk_chars=st.integers(1, 6),
)
def test_chunking_preserves_pre_tokens(text, chunk_chars):
    chunked_tokens = [
        token
        for chunk in iter_safe_chunks(text, chunk_chars)
        for token in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert chunked_tokens == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("unit", ["word ", "日本語。", "QUJD1+/="])
def test_chunks_long_texts_with_and_without_whitespace(unit):
    assert max(map(len, iter_safe_chunks(unit * 1000, 100))) < 110


@pytest.mark.parametrize(
    "name, chunk_chars",
    [(RANK_FILE, 2**16), (RANK_FILE, 3), ("byte_bpe_multi_50k.tiktoken", 50)],
)
def test_edge_cases_match_tiktoken_and_round_trip(spark, name, chunk_chars):
    rows = [*EDGE_CASE_ROWS, (1, EDGE_CASE_TEXT)]
    path = get_tokenizer_path(name)
    reference = reference_encoding(name)
    encoded_df = encode_byte_pairs(
        make_docs_with_conflicting_columns(spark, rows), path, chunk_chars=chunk_chars
    )
    expected = Counter(
        (doc_id, tuple(reference.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert (
        to_multiset(decode_byte_pairs(encoded_df, path, keep=("doc_id", "ids")))
        == expected
    )


def test_round_trips_megabyte_texts_and_pre_tokens(spark):
    reference = reference_encoding()
    path = get_tokenizer_path(RANK_FILE)
    newlines = "\n" * 1_500_000
    rows = [(0, huge_text()), (1, "ab" * 600_000), (2, f"one{newlines} two")]
    actual = decode_byte_pairs(
        encode_byte_pairs(documents(spark, rows), path), path, keep=("doc_id", "ids")
    )
    actual = actual.toArrow().sort_by("doc_id").to_pydict()
    assert actual["decoded"] == [text.encode() for _, text in rows]
    assert actual["ids"][:2] == [
        reference.encode_ordinary(text) for _, text in rows[:2]
    ]
    one_id, newline_pair_id, two_id = map(
        reference.encode_single_token, ("one", "\n\n", " two")
    )
    assert actual["ids"][2] == [one_id, *[newline_pair_id] * 750_000, two_id]


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark):
    ids = reference_encoding().encode_ordinary("😀")
    rows = [
        (0, ids[:1]),
        (1, ids[1:]),
        (2, None),
        (3, []),
        (4, [1, None]),
        (5, [50_256]),
        (6, [-1]),
    ]
    decoded_df = decode_byte_pairs(
        create_small_df(spark, "doc_id long, ids array<int>", rows),
        get_tokenizer_path(RANK_FILE),
    )
    first, second, *rest = decoded_df.toArrow().sort_by("doc_id")["decoded"].to_pylist()
    assert first and second and first + second == "😀".encode()
    assert rest == [b"", b"", None, None, None]


def test_output_columns_override_conflicting_passthrough_columns(spark):
    path = get_tokenizer_path(RANK_FILE)
    encoded_df = encode_byte_pairs(
        make_docs_with_conflicting_columns(spark, [(1, "a b")]),
        path,
        keep=CONFLICTING_COLUMNS,
    )
    row = decode_byte_pairs(encoded_df, path, keep=CONFLICTING_COLUMNS).first().asDict()
    assert row == dict.fromkeys(CONFLICTING_COLUMNS, "s") | {
        "ids": reference_encoding().encode_ordinary("a b"),
        "decoded": b"a b",
    }


def test_rejects_rank_file_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError):
        read_ranks(str(tmp_path / "ranks"))


def test_digests_match_reference_on_sample_and_empty_corpora(
    spark, small_dir, tmp_path
):
    reference = reference_encoding()
    expected = Counter()
    for doc_id, text in (
        read_documents(spark, small_dir).select("doc_id", "text").collect()
    ):
        ids = reference.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text or "")
        )
        expected[doc_id, len(ids), *digests] += 1
    actual_df = byte_pair_digests(spark, small_dir)
    assert (
        actual_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        and to_multiset(actual_df) == expected
    )
    assert byte_pair_digests(spark, write_corpus(spark, tmp_path, [])).collect() == []
