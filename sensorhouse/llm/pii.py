"""Detect PII in text: email and IP addresses, card and phone numbers, including obfuscated forms."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.llm.blocks import TextBlock, map_texts
from sensorhouse.llm.corpus import read_documents

Span = tuple[int, int]

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Top-level domains that mark "name at host dot ..." as an email address rather than ordinary prose.
COMMON_TLDS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "info",
    "biz",
    "io",
    "co",
    "eu",
    "uk",
    "de",
    "fr",
    "es",
    "ru",
)

# Map Cyrillic and Greek letters, dashes and full stops to their ASCII lookalikes.
HOMOGLYPHS = str.maketrans(
    "аеіјорсѕухАВЕКМНОРСТХαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–−。",
    "aeijopcsyxABEKMHOPCTXaikvopuABEZHIKMNOPTYX-----.",
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"


class Detector(NamedTuple):
    pattern: "re.Pattern | regex.Pattern"
    is_valid: Callable[[str], bool]
    needs: str = ""

    def spans(self, text: str) -> list[Span]:
        matches = self.pattern.finditer(text) if self.needs in text else ()
        return [match.span() for match in matches if self.is_valid(match[0])]


def _is_ipv4_address(found: str) -> bool:
    return all(
        len(octet := digits.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for digits in found.split(".")
    )


def _is_card_number(found: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(found) if digit.isdigit()]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_phone_number(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


# The lookbehinds only prevent a failed match from being retried within the same run of characters.
_LOCAL = "[A-Za-z0-9._%+-]"
DETECTORS = {
    "email": Detector(
        regex.compile(
            rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        bool,
        "@",
    ),
    "ip": Detector(
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ipv4_address
    ),
    "card": Detector(re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": Detector(re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}


class Edit(NamedTuple):
    """A span of a transducer's output and the input span that it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites the matches of a pattern and records the source span of each edit."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def __call__(self, text: str) -> tuple[str, list[Edit]]:
        parts, edits, cursor, shift = [], [], 0, 0
        for match in self.pattern.finditer(text):
            if (replacement := self.rewrite(match)) != match[0]:
                start, end = match.span()
                parts += text[cursor:start], replacement
                edits.append(
                    Edit(start + shift, start + shift + len(replacement), start, end)
                )
                cursor = end
                shift = shift + len(replacement) - (end - start)
        return "".join([*parts, text[cursor:]]), edits


def get_source_span(offset: int, edits: Sequence[Edit]) -> Span:
    """Return the span of a transducer's input that produced the output character at ``offset``."""
    index = bisect_right(edits, offset, key=lambda edit: edit.start)
    edit = edits[index - 1] if index else Edit(0, 0, 0, 0)
    if offset < edit.end:
        return edit.source_start, edit.source_end
    return offset - edit.end + edit.source_end, offset - edit.end + edit.source_end + 1


def _normalize_character(found: re.Match) -> str:
    """Map a character to its ASCII lookalike, if it has one, and drop invisible format characters."""
    if unicodedata.category(found[0]) == "Cf":
        return ""
    normalized = str(
        unicodedata.decimal(found[0], unicodedata.normalize("NFKC", found[0]))
    ).translate(HOMOGLYPHS)
    return normalized if normalized.isascii() else found[0]


_DIGIT_WORD = rf"(?:{'|'.join(DIGIT_WORDS)})\b"
_ANY_DIGIT = f"(?:[0-9]|{_DIGIT_WORD})"
_DIGITS = {word: str(digit) for digit, word in enumerate(DIGIT_WORDS)} | {"plus": "+"}
_BRACKETED = r"[ ]?[\[({{<][ ]?(?:{})[ ]?[\])}}>][ ]?"
_OBFUSCATED_DOT = "(?:" + _BRACKETED.format(r"dot|\.") + "|[ ]dot[ ])"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"
_OBFUSCATED_DOMAIN = rf"(?:{_DOMAIN_LABEL}(?:\.|{_OBFUSCATED_DOT})){{0,8}}{_DOMAIN_LABEL}{_OBFUSCATED_DOT}(?:{'|'.join(COMMON_TLDS)})\b"
_OPENING_LOOKAHEAD = r"(?=[ \[({<])"
_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE

TRANSDUCERS = (
    # Normalize homoglyphs. Accented Latin letters are skipped because they are not ASCII lookalikes.
    Transducer(re.compile("[^\x00-\x7fÀ-ž]"), _normalize_character),
    # Convert spelled-out digits and a "plus" before a number, dropping the separator before the next digit.
    Transducer(
        re.compile(
            rf"\b(?=[zotfsenp])({_DIGIT_WORD}|plus(?= {_ANY_DIGIT}))(?:,?[ -](?={_ANY_DIGIT}))?",
            _IGNORE_CASE_FLAGS,
        ),
        lambda found: _DIGITS[found[1].lower()],
    ),
    # Treat a bare "at" as "@" only when it is followed by a domain whose last dot is obfuscated.
    Transducer(
        re.compile(
            rf"{_OPENING_LOOKAHEAD}(?:{_BRACKETED.format('at|@')}| @ | at (?={_OBFUSCATED_DOMAIN}))",
            _IGNORE_CASE_FLAGS,
        ),
        lambda found: "@",
    ),
    Transducer(
        re.compile(_OPENING_LOOKAHEAD + _OBFUSCATED_DOT, _IGNORE_CASE_FLAGS),
        lambda found: ".",
    ),
)


def iter_pii_spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield ``(kind, start, end, disguised)`` for every PII match, ordered by kind and then by position."""
    normalized, alignments = text, []
    for transducer in TRANSDUCERS:
        normalized, edits = transducer(normalized)
        alignments.insert(0, edits)
    for kind, detector in DETECTORS.items():
        plain_spans = detector.spans(text)
        spans = [(start, end, False) for start, end in plain_spans]
        for start, end in detector.spans(normalized) if any(alignments) else ():
            for edits in alignments:
                start, end = (
                    get_source_span(start, edits)[0],
                    get_source_span(end - 1, edits)[1],
                )
            index = bisect_right(plain_spans, start, key=lambda span: span[0])
            if not index or plain_spans[index - 1][1] < end:
                spans.append((start, end, True))
        yield from ((kind, *span) for span in sorted(spans))


def detect_pii(docs: DataFrame, *, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each row's PII ``spans``, with fields ``kind``, ``start``, ``end`` and ``disguised``.

    Offsets are in code points of the original text, with ``end`` exclusive. The detectors first run on
    the raw text; matches of each kind are leftmost and non-overlapping, and any that fail validation are
    dropped. They run again after normalizing homoglyphs, spelled-out digits and obfuscated "@" and ".".
    Those matches are mapped back and added, unless covered by a raw-text match of the same kind.

    Rows are scanned independently, so null or duplicate ids have no effect. A null or empty text has
    no spans. Runtime is linear in text length.
    """

    def scan_block(block: TextBlock) -> list[list]:
        return [
            [
                list(iter_pii_spans(text.decode(errors="replace")))
                for text in block.texts
            ]
        ]

    return map_texts(docs, lambda: scan_block, f"spans {_SPANS_TYPE}", keep)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of unobfuscated PII spans, plus all spans including obfuscated ones."""
    detections = detect_pii(read_documents(spark, data_dir))
    detections = detections.withColumn(
        "plain", F.filter("spans", lambda span: ~span["disguised"])
    )
    return detections.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind("plain", kind)).cast("long").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        F.sha2(_format_spans("plain"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def _filter_spans_by_kind(spans_column: str, kind: str) -> Column:
    return F.filter(spans_column, lambda span: span["kind"] == kind)


def _format_spans(spans_column: str) -> Column:
    formatted = F.transform(
        spans_column,
        lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    return F.array_join(formatted, ",")
