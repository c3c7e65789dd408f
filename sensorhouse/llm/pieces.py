"""SentencePiece encoding and decoding, with each piece's offsets in the original text."""

from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sensorhouse.llm.blocks import TextBlock, to_list_array, bounds_of, map_texts
from sensorhouse.llm.corpus import read_documents, get_tokenizer_path
from sensorhouse.llm.normalizer import Normalizer, disable_normalization

PIECE_MODEL = "piece_bpe_32k.model"

_RESULT_SCHEMA = "ids array<int>, starts array<int>, ends array<int>, decoded string"


def encode_pieces(
    docs: DataFrame, model_path: str, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row, returning piece ``ids``, their ``starts`` and ``ends`` offsets, and the ``decoded`` text.

    Normalization is applied here, using the model's precompiled character map, to track each byte's source
    offset. SentencePiece tokenizes the result, and piece boundaries are mapped back to UTF-8 offsets in
    the original text. Ids match the library's, without BOS or EOS. Spans are contiguous; when one
    character produces several pieces, its span is assigned to the last one.

    Rows are encoded independently, so null or duplicate document ids have no effect. A null or empty text
    has no pieces and decodes to an empty string. The model is broadcast; its size depends on the vocabulary.
    Each text is encoded whole by one task, so task memory grows with text length.
    """
    return map_texts(
        docs,
        partial(_PieceEncoder, _broadcast_model(docs, model_path)),
        _RESULT_SCHEMA,
        keep,
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null arrays decode as empty, and null elements are skipped."""
    model = _broadcast_model(df, model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            yield pa.array(
                [_decode_ids(decoder, ids.values.to_numpy()) for ids in batch],
                pa.string(),
            )

    return df.withColumn(
        "decoded",
        decode(F.array_compact(F.coalesce("ids", F.array())).cast("array<int>")),
    )


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its piece ids, decoded text and spans.

    Spans are contiguous, so they are hashed as the first start offset followed by every end offset.
    """
    encoded = encode_pieces(
        read_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        _digest(F.concat(F.slice("starts", 1, 1), "ends")).alias("spans_sha256"),
    )


def _digest(numbers: Column) -> Column:
    return F.sha2(F.array_join(numbers.cast("array<string>"), ","), 256)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    model = Path(model_path).read_bytes()
    Normalizer(model)
    return df.sparkSession.sparkContext.broadcast(model)


def _decode_ids(decoder: SentencePieceProcessor, ids: np.ndarray) -> str:
    return decoder.decode(ids.tolist()) if len(ids) else ""


class _PieceEncoder:
    def __init__(self, model: Broadcast):
        self._normalize = Normalizer(model.value)
        self._decoder = SentencePieceProcessor(model_proto=model.value)
        self._cutter = SentencePieceProcessor(
            model_proto=disable_normalization(model.value)
        )
        ids = list(range(self._cutter.vocab_size()))
        sizes = [len(piece.encode()) for piece in self._cutter.id_to_piece(ids)]
        self._sizes = np.where(self._cutter.is_byte(ids), 1, sizes)

    def __call__(self, block: TextBlock) -> tuple:
        ids, piece_offsets = zip(*map(self._encode, block.texts), strict=True)
        bounds = bounds_of([len(piece_ids) for piece_ids in ids])
        columns = (
            ids,
            [offsets[:-1] for offsets in piece_offsets],
            [offsets[1:] for offsets in piece_offsets],
        )
        decoded = [_decode_ids(self._decoder, piece_ids) for piece_ids in ids]
        return (
            *(to_list_array(bounds, np.concatenate(column)) for column in columns),
            decoded,
        )

    def _encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids of a text and the source offsets of the piece boundaries."""
        normalized, source_offsets = self._normalize(text)
        ids = np.array(self._cutter.encode(normalized), np.int32)
        sizes = self._sizes[ids]
        if self._cutter.unk_id() in ids:
            # An unknown piece can cover any number of bytes, so its length must come from its surface form.
            sizes = [
                len(piece.encode())
                for piece in self._cutter.encode(normalized.decode(), out_type=str)
            ]
        return ids, source_offsets[bounds_of(sizes)].astype(np.int32)
