"""Build fill-in-the-middle (FIM) training examples by moving a middle span to the end (Bavarian et al., 2022)."""

import hashlib
import struct
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.llm.blocks import NOT_WHITE_SPACE, TextBlock, map_texts
from sensorhouse.llm.boundary_set import BoundarySet
from sensorhouse.llm.corpus import read_documents

# Sentinels cannot overlap each other, so concatenating them with text segments never creates an extra sentinel.
PREFIX, MIDDLE, SUFFIX = SENTINELS = ("<P>", "<M>", "<S>")

# Segment order for each FIM format. Each segment is preceded by its sentinel.
FIM_FORMATS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"
UNITS = ("word", "line", "character")

_RESULT_SCHEMA = (
    "n long, form string, prefix_chars long, middle_chars long, output string"
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class InfillConfig(NamedTuple):
    """FIM settings: ``percent`` of texts are transformed, and ``spm_percent`` of those use the suffix-first format.

    Texts are split at unit boundaries. A ``word`` includes its leading whitespace, and whitespace at the end
    of a text counts as a word. A ``line`` includes its line feed. A ``character`` is a code point.
    """

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80
    unit: str = "word"


def find_unit_boundaries(text: bytes, unit: str) -> BoundarySet:
    """Return the code point offsets of the start of a UTF-8 text and the end of each unit."""
    leading_bytes = text.translate(None, _CONTINUATION_BYTES)
    is_boundary = np.ones(len(leading_bytes) + 1, bool)
    if unit == "word":
        is_non_space = np.frombuffer(leading_bytes.translate(NOT_WHITE_SPACE), bool)
        is_boundary[1:-1] = is_non_space[:-1] > is_non_space[1:]
    elif unit == "line":
        is_boundary[1:-1] = np.frombuffer(leading_bytes, np.uint8)[:-1] == ord("\n")
    return BoundarySet(is_boundary)


def fill_in_middle(
    docs: DataFrame,
    rules: InfillConfig = InfillConfig(),
    *,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Split texts at two random boundaries and reorder the three segments using a random FIM format.

    Returns each row's unit count ``n``, its format ``form``, ``prefix_chars`` and ``middle_chars`` in code
    points, and the ``output``. All randomness derives from the SHA-256 of the seed and ``doc_id``, so results
    are deterministic across partitionings, retries and duplicate rows. Equal split points produce an empty
    middle. A null id is hashed as an empty string.

    A text stays ``plain``, with null lengths, if it is not sampled, contains a sentinel, or is empty or null;
    null becomes an empty string. Long texts are processed without chunking. Boundaries take at most about
    one bit per character, and task memory is a few times the text size. No shuffle is needed.
    """
    if rules.unit not in UNITS:
        raise ValueError(f"the unit must be one of {UNITS}")
    return map_texts(
        docs,
        lambda: partial(_rearrange_block, rules),
        _RESULT_SCHEMA,
        keep,
        reads=["doc_id"],
    )


def restore_text(output: Column, fim_format: Column) -> Column:
    """Reconstruct the original text from the ``output`` of :func:`fill_in_middle`."""
    restored = F.when(fim_format == PLAIN, output)
    for name, order in FIM_FORMATS.items():
        segments, rest = {}, output
        for sentinel in reversed(order):
            segments[sentinel], rest = F.substring_index(
                rest, sentinel, -1
            ), F.substring_index(rest, sentinel, 1)
        restored = restored.when(
            fim_format == name,
            F.concat(*(segments[sentinel] for sentinel in SENTINELS)),
        )
    return restored


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's split metadata and SHA-256 digests of its training example and restored text."""
    examples = fill_in_middle(read_documents(spark, data_dir))
    restored = restore_text(F.col("output"), F.col("form"))
    digests = {
        "output_sha256": F.sha2("output", 256),
        "restored_sha256": F.sha2(restored, 256),
    }
    return examples.withColumns(digests).drop("output")


def _rearrange_block(rules: InfillConfig, block: TextBlock) -> zip:
    return zip(
        *map(partial(_rearrange, rules), block.rows["doc_id"].to_pylist(), block.texts),
        strict=True,
    )


def _rearrange(rules: InfillConfig, doc_id: int | None, data: bytes) -> tuple:
    text = data.decode()
    boundaries = find_unit_boundaries(data, rules.unit)
    digest = hashlib.sha256(
        f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()
    ).digest()
    *split_hashes, sample_hash, format_hash = struct.unpack_from(">4I", digest)
    n_units = len(boundaries) - 1
    if (
        not text
        or sample_hash % 100 >= rules.percent
        or any(sentinel in text for sentinel in SENTINELS)
    ):
        return n_units, PLAIN, None, None, text
    start, end = sorted(
        boundaries.select(split_hash % len(boundaries)) for split_hash in split_hashes
    )
    segments = {PREFIX: text[:start], MIDDLE: text[start:end], SUFFIX: text[end:]}
    fmt = "spm" if format_hash % 100 < rules.spm_percent else "psm"
    return (
        n_units,
        fmt,
        start,
        end - start,
        "".join(sentinel + segments[sentinel] for sentinel in FIM_FORMATS[fmt]),
    )
