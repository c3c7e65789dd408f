"""Batch texts into size-bounded blocks for operators that run NumPy code on executors.

A text is never split across blocks. Task memory scales with the larger of the block size and the longest text.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorhouse.llm.corpus import get_passthrough_columns, quoted

BLOCK_BYTES = 2**21

# Added to each row's text size so that a block of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 1024

# Lookup tables mapping each byte to a character class. A word is a run of bytes of the same nonzero class.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(
    byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)
)
WORDS_AND_MARKS = bytes(
    nonspace + alnum
    for nonspace, alnum in zip(NOT_WHITE_SPACE, LETTERS_AND_DIGITS, strict=True)
)


class Words(NamedTuple):
    """A block's words, with A-Z lowercased. Text ``i`` has the words in ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return group_ids_from_bounds(self.bounds)

    def distinct_hashes(self) -> np.ndarray:
        # Converting to Python bytes via NumPy is ten times faster than to_pylist.
        words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class TextBlock:
    """Consecutive ``rows`` with their texts concatenated as UTF-8. Text ``i`` starts at ``offsets[i]`` in ``data``."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.texts: list[bytes] = [
            text or b"" for text in rows["text"].cast(pa.large_binary()).to_pylist()
        ]
        self.data = b"".join(self.texts)
        self.offsets = bounds_of([len(text) for text in self.texts])

    def __len__(self) -> int:
        return len(self.texts)

    def words(self, class_table: bytes) -> Words:
        byte_classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        is_boundary = np.zeros(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        is_word = byte_classes[run_offsets[:-1]] != 0
        encoded = (
            slice_buffer(self.data.lower(), run_offsets)
            .filter(pa.array(is_word))
            .dictionary_encode()
        )
        word_indices = np.flatnonzero(is_word)
        starts = run_offsets[word_indices]
        bounds = np.searchsorted(starts, self.offsets)
        return Words(
            starts,
            run_offsets[word_indices + 1],
            bounds,
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )


def slice_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def bounds_of(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_ids_from_bounds(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the bounds of consecutive groups."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    bounds = bounds_of(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    for batch in batches:
        bounds = bounds_of(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + np.int64(_ROW_OVERHEAD_BYTES)
        )
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                int(np.searchsorted(bounds, bounds[start] + block_bytes, "right")) - 1,
            )
            yield TextBlock(batch.slice(start, end - start))
            start = end


def map_texts(
    docs: DataFrame,
    mapper_factory: Callable[[], Callable[[TextBlock], Iterable]],
    result_ddl: str,
    keep: Sequence[str],
    *,
    reads: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute the ``result_ddl`` columns for each text and pass through the ``keep`` columns, without a shuffle.

    Each task calls ``mapper_factory`` once to get a function that maps a block to the result columns.
    The columns listed in ``reads`` are available to that function in the block's rows.
    """
    result_schema = StructType.fromDDL(result_ddl)
    keep_cols = get_passthrough_columns(keep, result_schema.names)
    input_cols = list(dict.fromkeys([*keep_cols, *reads, "text"]))
    # Spark cannot pass columns with a dot in their name to Python, so alias every column by position.
    input_df = docs.select(
        *(quoted(name).alias(f"_{i}") for i, name in enumerate(input_cols))
    )
    schema = StructType(input_df.schema.fields[: len(keep_cols)] + result_schema.fields)
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = mapper_factory()
        for block in iter_text_blocks(
            (batch.rename_columns(input_cols) for batch in batches), block_bytes
        ):
            results = to_record_batch(mapper(block), arrow_schema)
            yield pa.RecordBatch.from_arrays(
                [*block.rows.select(keep_cols).columns, *results.columns], schema.names
            )

    return input_df.mapInArrow(map_batches, schema).toDF(
        *keep_cols, *result_schema.names
    )


def summarise_partitions(
    docs: DataFrame,
    summarise: Callable[[Iterator[TextBlock]], Iterator[Iterable]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``summarise`` to each partition's text blocks. It yields its output rows as batches of columns."""
    schema = to_arrow_schema(StructType.fromDDL(result_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(columns, schema)
            for columns in summarise(iter_text_blocks(batches))
        )

    return docs.select("text").mapInArrow(map_batches, result_ddl)
