"""Byte-level BPE tokenization with tiktoken, using a local rank file."""

import base64
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorhouse.llm.blocks import TextBlock, to_list_array, bounds_of, map_texts
from sensorhouse.llm.corpus import (
    get_passthrough_columns,
    quoted,
    read_documents,
    get_tokenizer_path,
)

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex. BPE merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 2**16
_IDS_PER_CALL = 2**16

# Positions that are always pre-token boundaries, and where splitting the text does not change how either
# side is pre-tokenized. SPLIT_PATTERN has no lookbehind, and uses lookahead only at the end of whitespace.
# Letters, digits and punctuation are limited to those classified identically in all Unicode versions.
_SAFE_SPLIT_PATTERN = regex.compile(
    r"""
      (?<= \P{White_Space} )          (?= \p{White_Space} )
    | (?<= \p{White_Space} )          (?= \p{White_Space} \P{White_Space} )
    | (?<= [A-Za-z一-龥] )    (?= [!-@\[-`{-~、。，] )
    | (?<= [0-9] )                    (?= [!-/:-~] )
    """,
    regex.VERBOSE,
)
_TRAILING_SPACE = regex.compile(r"\p{White_Space}*", regex.REVERSE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, which is also its token id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a rank for some single bytes, so it cannot encode every text"
        )
    return ranks


def iter_safe_chunks(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Yield chunks that preserve pre-tokenization, each ending at the first safe boundary past ``chunk_chars``."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := _SAFE_SPLIT_PATTERN.search(text, start + chunk_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def encode_byte_pairs(
    docs: DataFrame,
    rank_path: str,
    *,
    chunk_chars: int = CHUNK_CHARS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each row's full text as token ``ids``, matching tiktoken without special tokens.

    The vocabulary-sized rank table is read once and broadcast, and no shuffle is needed. Texts longer
    than ``chunk_chars`` are encoded in chunks, which does not affect the ids. Task memory is a few
    times the text size; only individual pre-tokens are merged in one piece regardless of length.

    Null and empty texts produce no ids. Rows are encoded independently, so null or duplicate document
    ids have no effect. Special token strings are treated as plain text. Rank ties merge the leftmost pair.
    """
    if not 0 < chunk_chars <= CHUNK_CHARS:
        raise ValueError(f"chunk_chars must be from 1 to {CHUNK_CHARS}")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    return map_texts(
        docs,
        lambda: partial(_Codec(ranks).encode_block, chunk_chars),
        "ids array<int>",
        keep,
    )


def decode_byte_pairs(
    df: DataFrame, rank_path: str, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's token ``ids`` into a binary ``decoded`` column.

    Returns raw bytes because a slice of a token sequence may end mid-character. A null array decodes to
    empty bytes, and an array containing a null or unknown id decodes to null. Rows are decoded independently.
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    passthrough_cols = get_passthrough_columns(keep, ["decoded"])
    input_cols = list(dict.fromkeys([*passthrough_cols, "ids"]))
    inputs = df.select(
        *(quoted(name).alias(f"_{i}") for i, name in enumerate(input_cols))
    )
    schema = StructType(inputs.schema.fields[: len(passthrough_cols)]).add(
        "decoded", "binary"
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(ranks)
        for batch in batches:
            decoded = pa.array(
                (codec.decode(ids.values) for ids in batch[input_cols.index("ids")]),
                pa.binary(),
            )
            yield pa.record_batch(
                [*batch.columns[: len(passthrough_cols)], decoded], names=schema.names
            )

    return inputs.mapInArrow(decode_batches, schema).toDF(*passthrough_cols, "decoded")


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    path = get_tokenizer_path(RANK_FILE, tokenizer_dir)
    encoded = encode_byte_pairs(read_documents(spark, data_dir), path).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), " "), 256
            ),
        }
    )
    decoded = decode_byte_pairs(
        encoded, path, keep=("doc_id", "n_tokens", "ids_sha256")
    )
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


class _Codec:
    def __init__(self, ranks: Broadcast):
        self._ranks = ranks.value
        self._encoding = self._splitting_by(SPLIT_PATTERN)

    def encode_block(self, chunk_chars: int, block: TextBlock) -> list[pa.Array]:
        encoded_texts = [
            list(self._encode(text.decode(), chunk_chars)) for text in block.texts
        ]
        ids = np.concatenate(
            [chunk for chunks in encoded_texts for chunk in chunks]
        ).view(np.int32)
        return [
            to_list_array(
                bounds_of([sum(map(len, chunks)) for chunks in encoded_texts]), ids
            )
        ]

    def decode(self, ids: pa.Array | None) -> bytes | None:
        if ids is None:
            return b""
        if ids.null_count:
            return None
        values = ids.to_numpy()
        id_batches = (
            values[start : start + _IDS_PER_CALL].tolist()
            for start in range(0, len(values), _IDS_PER_CALL)
        )
        try:
            return b"".join(map(self._encoding.decode_bytes, id_batches))
        except (KeyError, OverflowError):
            return None

    def _encode(self, text: str, chunk_chars: int) -> Iterator[np.ndarray]:
        for chunk in iter_safe_chunks(text, chunk_chars):
            # A huge whitespace run overflows tiktoken's regex engine. It is one pre-token at the end of its chunk.
            end = (
                _TRAILING_SPACE.match(chunk).start()
                if len(chunk) > chunk_chars
                else len(chunk)
            )
            yield self._encoding.encode_to_numpy(chunk[:end], disallowed_special=())
            if end < len(chunk):
                yield self._unsplit.encode_to_numpy(chunk[end:], disallowed_special=())

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._splitting_by("(?s).+")

    def _splitting_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
