"""Count byte-level BPE tokens, skipping merges for pre-tokens known to encode as a single token."""

import json
import re
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from sensorhouse.llm.blocks import (
    TextBlock,
    bounds_of,
    map_texts,
    slice_buffer,
    concat_ranges,
)
from sensorhouse.llm.corpus import read_documents, get_tokenizer_path

CONTEXT_TOKENS = 1024

# A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# Character classes and contractions used by the byte-level pre-tokenizer regex.
_UNSEEN, _OTHER, _LETTER, _NUMBER, _SPACE = range(5)
_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}
_CONTRACTION = re.compile(r"'(?:s|t|re|ve|m|ll|d)")


def find_single_token_strings(tokenizer: Tokenizer) -> list[bytes]:
    """Return the vocabulary strings that encode as a single token, verified by tokenizing each one.

    Vocabulary membership is not enough: a higher-priority merge can make a token unreachable.
    """
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    single_tokens = (
        token for token in vocabulary if len(tokenizer.model.tokenize(token)) == 1
    )
    return [
        token.translate(_UNICODE_TO_BYTE).encode("latin-1") for token in single_tokens
    ]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``n_bytes``, ``n_tokens`` and ``n_whole`` (tokens that needed no BPE merging) for each row.

    Counts match the ``tokenizers`` library for a byte-level BPE file, without BOS/EOS tokens,
    truncation or padding. A special token's string counts as one token. The single-token lookup
    is computed once and broadcast; its size is bounded by the vocabulary.

    Rows are counted independently, so null or duplicate ids have no effect. Null and empty texts count as 0.
    Each text is processed by a single task, whose memory usage grows with the text's length.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level_bpe(json.loads(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, find_single_token_strings(Tokenizer.from_str(tokenizer_json)))
    )
    return map_texts(
        docs,
        partial(_TokenCounter, tokenizer_broadcast),
        "n_bytes long, n_tokens long, n_whole long",
        keep,
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte count, token count, and whether it exceeds a 1,024-token context window."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _require_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level_split = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    is_deterministic_bpe = config["model"]["type"] == "BPE" and not config["model"].get(
        "dropout"
    )
    has_token_flags = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if (
        not (is_byte_level_split and is_deterministic_bpe)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_token_flags
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, a prefix space or stripping tokens can be counted"
        )


class _TokenCounter:
    def __init__(self, tokenizer_broadcast: Broadcast):
        tokenizer_json, single_tokens = tokenizer_broadcast.value
        tokenizer = Tokenizer.from_str(tokenizer_json)
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._whole = pa.array(
            [*single_tokens, *map(str.encode, special_tokens)], pa.large_binary()
        )
        self._merge = tokenizer.model.tokenize
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)

    def __call__(self, block: TextBlock) -> tuple:
        split_offsets = self._pre_token_cuts(block)
        pre_tokens = slice_buffer(block.data, split_offsets).dictionary_encode()
        is_single_token = pc.is_in(pre_tokens.dictionary, self._whole).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(is_single_token), np.int64)
        token_counts[~is_single_token] = [
            len(self._merge(pre_token.decode("latin-1").translate(_BYTE_TO_UNICODE)))
            for pre_token in pre_tokens.dictionary.filter(~is_single_token).to_pylist()
        ]
        codes = pre_tokens.indices.to_numpy()
        bounds = np.searchsorted(split_offsets, block.offsets)
        return np.diff(block.offsets), *(
            np.diff(bounds_of(counts[codes])[bounds])
            for counts in (token_counts, is_single_token)
        )

    def _pre_token_cuts(self, block: TextBlock) -> np.ndarray:
        """Return the byte offsets of the block's pre-token boundaries, vectorized over all characters."""
        text = block.data.decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(
            np.frombuffer(block.data + b" ", np.uint8) & 0xC0 != 0x80
        )
        bounds = np.searchsorted(byte_offsets, block.offsets).tolist()
        doc_spans = zip(bounds, bounds[1:], strict=False)
        special_spans = [
            match.span()
            for start, end in doc_spans
            for match in self._special.finditer(text, start, end)
        ]
        special_spans = np.array(special_spans, np.int64).reshape(-1, 2)
        is_hard_boundary = np.zeros(len(text) + 1, bool)
        is_hard_boundary[bounds] = is_hard_boundary[special_spans] = True

        char_classes = self._classes_of(code_points)
        is_split = is_hard_boundary.copy()
        is_split[1:-1] |= char_classes[1:] != char_classes[:-1]
        # The last whitespace character before a word is its own pre-token, except a space, which attaches to the word.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        is_split[last_spaces] = True
        is_split[last_spaces + 1] = code_points[last_spaces] != ord(" ")
        for match in _CONTRACTION.finditer(text):
            start, end = match.span()
            if is_split[start] and not is_hard_boundary[start + 1 : end].any():
                is_split[start + 1], is_split[end] = False, True
        is_split[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return byte_offsets[is_split]

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points with the ``tokenizers`` regex engine, so the results match its Unicode version."""
        uncached = np.flatnonzero(
            np.bincount(code_points[self._classes[code_points] == _UNSEEN])
        )
        self._classes[uncached] = _OTHER
        for char_class, pattern in _CLASS_PATTERNS.items():
            matcher = Split(Regex(pattern), "removed", invert=True)
            for _, (start, end) in matcher.pre_tokenize_str(
                "".join(map(chr, uncached))
            ):
                self._classes[uncached[start:end]] = char_class
        return self._classes[code_points]
