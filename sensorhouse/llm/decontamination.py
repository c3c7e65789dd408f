"""Detect benchmark contamination in training documents, using one FM-index per shard."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.llm.blocks import (
    BLOCK_BYTES,
    LETTERS_AND_DIGITS,
    TextBlock,
    Words,
    to_list_array,
    to_struct_array,
    bounds_of,
    map_texts,
    group_ids_from_bounds,
    concat_ranges,
)
from sensorhouse.llm.corpus import read_benchmark, read_documents, text_or_empty
from sensorhouse.llm.fm_index import FMIndex
from sensorhouse.sources.staging import stage

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>"
)

# Prevents matches across documents. Symbol 0 is reserved for the index terminator and for padding short n-grams.
_SEPARATOR = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_bytes: int = 2**21,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Flag the words in each row that are covered by an n-gram of a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
    is ``window_words`` consecutive words of an item, or the entire item if it is shorter. Returns
    ``n_words``, ``n_hit``, the merged ``spans`` to remove (UTF-8 byte offsets, see ``corpus.remove_spans``)
    and the matching ``item_ids`` as sorted strings.

    Each task indexes its texts in shards of ``shard_bytes``, so documents are not shuffled. The benchmark
    is sized first and broadcast in partitions of about ``benchmark_bytes``, with one pass per partition.

    Rows are processed independently, so null or duplicate ids have no effect. Null and empty texts in
    either table have no words. Items that share an id count once; items with a null id match but are
    not listed. A text larger than ``shard_bytes`` is indexed unsplit in its own shard.
    """
    sc = docs.sparkSession.sparkContext
    result = docs.withColumns(
        {
            "spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for n_remaining, items in _split_benchmark(benchmark, benchmark_bytes):
        search = partial(
            _ShardSearch, sc.broadcast(_build_ngram_table(items, window_words))
        )
        cols = list(dict.fromkeys([*keep, "text"])) if n_remaining else keep
        result = map_texts(
            result,
            search,
            _RESULT_SCHEMA,
            cols,
            reads=("spans", "item_ids"),
            block_bytes=shard_bytes,
        )
        result = stage(result) if n_remaining else result
    return result


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word count, words covered by benchmark 10-grams, and matching items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _split_benchmark(
    benchmark: DataFrame, partition_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Hash-partition the benchmark, yielding (partitions remaining, items) for at least one partition."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_partitions = n_bytes // partition_bytes + 1
    for partition in reversed(range(n_partitions)):
        yield partition, items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions)) == partition
        ).toArrow()


def _build_ngram_table(items: pa.Table, window_words: int) -> dict:
    """Build a table of distinct n-grams, as rows of 1-based word ids, and the items that contain each one."""
    batch = pa.record_batch(
        {name: items[name].combine_chunks() for name in items.column_names}
    )
    words = TextBlock(batch).words(LETTERS_AND_DIGITS)
    word_counts = np.diff(words.bounds)
    ngram_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window_words + 1, 1), 0
    )
    item_idx = group_ids_from_bounds(bounds_of(ngram_counts))
    indices = concat_ranges(words.bounds[:-1], ngram_counts)[:, None] + np.arange(
        window_words
    )
    indices[indices >= words.bounds[item_idx + 1, None]] = len(words.codes)
    ngrams, ngram_idx = np.unique(
        np.append(words.codes + 1, 0)[indices].astype(np.int32),
        axis=0,
        return_inverse=True,
    )
    ngram_idx, item_idx = np.unique(np.stack([ngram_idx, item_idx]), axis=1)
    return {
        "vocabulary": words.distinct,
        "phrases": ngrams,
        "item_ids": to_list_array(
            np.searchsorted(ngram_idx, np.arange(len(ngrams) + 1)),
            batch["item_id"].take(item_idx),
        ),
    }


class _ShardSearch:
    def __init__(self, ngram_table: Broadcast):
        self._vocabulary = ngram_table.value["vocabulary"]
        self._phrases = ngram_table.value["phrases"]
        self._item_ids = ngram_table.value["item_ids"]

    def __call__(self, shard: TextBlock) -> tuple:
        words = shard.words(LETTERS_AND_DIGITS)
        doc_idx = words.owners()
        ngram_idx, starts = self._occurrences(words, doc_idx)
        ends = starts + np.count_nonzero(self._phrases[ngram_idx], axis=1)
        prev_starts, prev_ends = _spans_to_word_ranges(shard, words)
        start_counts, end_counts = (
            np.bincount(np.concatenate(endpoints), minlength=len(doc_idx) + 1)
            for endpoints in ((starts, prev_starts), (ends, prev_ends))
        )
        hits = np.flatnonzero(np.cumsum(start_counts - end_counts))
        return (
            np.diff(words.bounds),
            np.bincount(doc_idx[hits], minlength=len(shard)),
            _merge_hit_spans(shard, words, hits, doc_idx[hits]),
            self._items(shard, doc_idx[starts], ngram_idx),
        )

    def _occurrences(
        self, words: Words, doc_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram index and starting word index of every match in the shard."""
        symbols = np.full(len(doc_idx) + len(words.bounds) - 1, _SEPARATOR, np.int32)
        positions = np.arange(len(doc_idx)) + doc_idx
        symbols[positions] = words.codes + _SEPARATOR + 1
        vocab_to_symbol = pc.add(
            pc.index_in(self._vocabulary, words.distinct), _SEPARATOR + 1
        ).fill_null(-1)
        ngrams = np.append(0, vocab_to_symbol.to_numpy())[self._phrases]
        candidates = np.flatnonzero((ngrams >= 0).all(axis=1))
        matches, starts = FMIndex(symbols).find(ngrams[candidates])
        return candidates[matches], np.searchsorted(positions, starts)

    def _items(
        self, shard: TextBlock, doc_idx: np.ndarray, ngram_idx: np.ndarray
    ) -> list[list[str]]:
        item_ids = [set(prev_ids) for prev_ids in shard.rows["item_ids"].to_pylist()]
        doc_idx, ngram_idx = np.unique(np.stack([doc_idx, ngram_idx]), axis=1)
        for doc, matched_ids in zip(
            doc_idx.tolist(), self._item_ids.take(ngram_idx).to_pylist(), strict=True
        ):
            item_ids[doc].update(matched_ids)
        return [sorted(matched_ids - {None}) for matched_ids in item_ids]


def _spans_to_word_ranges(shard: TextBlock, words: Words) -> list[np.ndarray]:
    """Convert the byte spans found for earlier benchmark partitions to word index ranges."""
    spans = shard.rows["spans"]
    offsets = np.repeat(shard.offsets[:-1], pc.list_value_length(spans).to_numpy())
    return [
        np.searchsorted(words.starts, offsets + spans.flatten().field(key).to_numpy())
        for key in ("start", "end")
    ]


def _merge_hit_spans(
    shard: TextBlock, words: Words, hits: np.ndarray, doc_idx: np.ndarray
) -> pa.Array:
    """Merge each run of consecutive matched words within a document into one span."""
    is_start = np.diff(hits + doc_idx, prepend=-2) > 1
    is_end = np.roll(is_start, -1)
    doc_idx = doc_idx[is_start]
    spans = to_struct_array(
        start=words.starts[hits[is_start]] - shard.offsets[doc_idx],
        end=words.ends[hits[is_end]] - shard.offsets[doc_idx],
    )
    return to_list_array(np.searchsorted(doc_idx, np.arange(len(shard) + 1)), spans)
