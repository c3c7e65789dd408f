"""Tests for PII detection. All addresses and numbers are synthetic."""

import random
import re
import time
from collections import Counter
from hashlib import sha256

import pytest

from sensorhouse.llm.corpus import read_documents
from sensorhouse.llm.pii import detect_pii, personal_data_spans, iter_pii_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            int(char)
            for pos, d in enumerate(digits[::-1])
            for char in str(d * (1 + pos % 2))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_unobfuscated_spans_are_validated_leftmost_matches():
    rng, kind_counts = random.Random(0), Counter()
    fragments = [
        *"@@....+- (_a0é",
        "1.2",
        "255",
        "256",
        "0007",
        "4111 1111 ",
        "+44",
        "b.c",
        " dot ",
        "one",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 20)))
        expected = reference_pii_spans(text)
        assert [span[:3] for span in iter_pii_spans(text) if not span[3]] == expected
        kind_counts.update(kind for kind, *_ in expected)
    assert set(kind_counts) == set(RULES)


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jo.doe [at] example (DOT) com"),
        ("email", "jo at mail.example dot org"),
        ("email", "jo @ example[.]com"),
        ("email", "ｊо＠exа​mple．com"),
        ("ip", "one nine two dot one six eight dot zero dot seven"),
        ("ip", "10[.]0[.]0[.]１"),
        ("card", "４１１１ 1111–1111 one one one One"),
        ("phone", "plus four four two zero 7946 ٠٩٥٨"),
    ],
)
def test_obfuscated_pii_spans_map_to_original_offsets(kind, disguised):
    prefix = "😀 ﬁne​, nine: "
    spans = list(iter_pii_spans(f"{prefix}{disguised}; two more"))
    assert spans == [(kind, len(prefix), len(prefix + disguised), True)]


@pytest.mark.parametrize(
    "text",
    [
        "look at this.Then one or two",
        "meet at the dot of nine",
        "someone plus one at 3.5",
    ],
)
def test_ordinary_sentences_have_no_spans(text):
    assert not list(iter_pii_spans(text))


@pytest.mark.parametrize("unit", ["a", "1", "1.", " at a.", " at a dot", "+1"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * (300_000 // len(unit)) + "@"
    start_time = time.process_time()
    list(iter_pii_spans(text))
    assert time.process_time() - start_time < 5


def test_counts_and_digests_match_reference(spark, small_dir):
    expected = Counter()
    for row in read_documents(spark, small_dir).collect():
        spans = reference_pii_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in RULES)
        expected[
            row.doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    assert to_multiset(personal_data_spans(spark, small_dir)) == expected


def test_obfuscated_spans_are_listed_but_not_counted(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [(1, "a[at]b.org, c@d.org")])
    assert personal_data_spans(spark, corpus_dir).select(
        "n_email", "spans"
    ).first() == (1, "email:0:10,email:12:19")


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_and_empty_tables(spark, rows):
    result_df = detect_pii(
        make_docs_with_conflicting_columns(spark, rows), keep=("doc_id", "spans")
    )
    assert to_multiset(result_df) == Counter((doc_id, ()) for doc_id, _ in rows)
