"""Exact BM25 search over an inverted index whose documents are stratified by length."""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorhouse.functions.columns import zero_if_null
from sensorhouse.llm.blocks import (
    LETTERS_AND_DIGITS,
    TextBlock,
    to_record_batch,
    to_list_array,
    bounds_of,
    map_texts,
    iter_text_blocks,
)
from sensorhouse.llm.corpus import read_benchmark, read_documents
from sensorhouse.llm.strata import (
    Postings,
    BM25Scoring,
    ShardSearch,
    Strata,
    build_shard,
)
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.sources.staging import stage, stage_with_metrics

SHARD_BYTES = 2**24

# Queries run against each shard in blocks of roughly this size, regardless of the total query count.
QUERIES_PER_BLOCK = 256
TERMS_PER_BLOCK = 8192

# The index has one row per (shard, term), plus one null-term row per shard holding its document metadata.
_RUN_COLUMNS = ("strata", "tfs", "sizes", "members")
_ENTRY_SCHEMA = """shard long, term string, df int, strata array<smallint>, tfs array<int>, sizes array<smallint>,
    members array<smallint>, doc_ids array<long>, normalisers array<long>, bounds array<int>"""


class SearchIndex(NamedTuple):
    """Inverted index ``entries`` with the document count and scoring parameters. Reusable across searches."""

    entries: DataFrame
    n_documents: int
    scoring: BM25Scoring

    def postings(self) -> DataFrame:
        return self.entries.where(F.isnotnull("term")).select(
            "shard", "term", "df", *_RUN_COLUMNS
        )

    def shards(self) -> DataFrame:
        return self.entries.where(F.isnull("term")).select(
            "shard", "doc_ids", "normalisers", "bounds"
        )


def build_index(
    docs: DataFrame,
    scoring: BM25Scoring = BM25Scoring(),
    shard_bytes: int = SHARD_BYTES,
) -> SearchIndex:
    """Build an inverted index of all terms in two passes, without a shuffle.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The first pass
    computes the average document length, and the second writes one shard per ``shard_bytes`` of text.
    A larger text gets its own shard and needs about ten times its size in task memory.

    Every row is a document, including duplicates and rows with a null id. Null and empty texts have no
    terms and do not count as documents. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if not (
        0 < shard_bytes <= SHARD_BYTES
        and scoring.k1_tenths >= 0
        and 0 <= scoring.b_percent <= 100
    ):
        raise ValueError(
            f"a shard takes 1 to {SHARD_BYTES} bytes, k1 is not negative and b is 0 to 100 percent"
        )
    doc_lengths = map_texts(docs, lambda: _count_terms, "n long", ())
    n_documents, n_terms = doc_lengths.agg(
        F.count_if(F.col("n") > 0), zero_if_null(F.sum("n"))
    ).first()
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, block in enumerate(
            iter_text_blocks(batches, shard_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            for columns in _build_index_entries(
                block,
                partial(scoring.normalisers, n_documents=n_documents, n_terms=n_terms),
            ):
                n_rows = len(next(iter(columns.values())))
                columns["shard"] = np.full(n_rows, shard_id)
                yield to_record_batch(
                    (
                        columns.get(field.name, pa.nulls(n_rows, field.type))
                        for field in schema
                    ),
                    schema,
                )

    entries = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        index_shards, _ENTRY_SCHEMA
    )
    return SearchIndex(stage(entries), n_documents, scoring)


def search(index: SearchIndex, queries: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the ``top`` documents per query (``item_id``, ``text``).

    The score is the sum, over distinct query terms, of the IDF weight ``floor(1000 ln((2N + 2) / (2 df + 1)))``
    times the term's impact. Only postings for query terms are shuffled. Each shard ranks its own documents,
    then the per-shard top-k results are merged. The result is identical to exhaustive scoring.

    Ties are broken by ascending ``doc_id``, nulls first. Only positive scores are returned, so a query with
    null or empty text produces no rows. Rows that share an ``item_id``, including null, form one query
    with the union of their terms. Other columns are ignored.
    """
    if top < 1:
        raise ValueError("top must be 1 or more")
    tokenized_queries, metrics = stage_with_metrics(
        map_texts(
            queries, lambda: _extract_distinct_terms, "terms array<string>", ["item_id"]
        ),
        queries=F.count("*"),
        terms=zero_if_null(F.sum(F.size("terms"))),
    )
    n_blocks = max(
        1,
        ceil(metrics["queries"] / QUERIES_PER_BLOCK),
        ceil(metrics["terms"] / TERMS_PER_BLOCK),
    )
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).cast("int").alias("block")
    query_terms = tokenized_queries.select(
        block, F.explode("terms").alias("term"), F.struct("item_id").alias("item")
    )

    doc_freqs = skew_aware_join(
        index.postings().select("term", "df"),
        stage(query_terms.select("term").distinct()),
        "term",
        "left_semi",
    )
    idf = F.floor(
        1000 * F.ln((2 * index.n_documents + 2) / (2 * F.sum("df") + 1))
    ).alias("weight")
    queries_by_term = query_terms.groupBy("block", "term").agg(
        F.collect_set("item").alias("items")
    )
    weighted_terms = stage(
        skew_aware_join(
            queries_by_term, stage(doc_freqs.groupBy("term").agg(idf)), "term", "inner"
        )
    )

    group_keys = ["shard", "block"]
    postings = skew_aware_join(
        index.postings().drop("df"), weighted_terms, "term", "inner"
    ).drop("term")
    shards = index.shards().withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    # Both sides derive from the same table, so re-alias their columns to avoid ambiguous references in the cogroup.
    postings = postings.toDF(*postings.columns)
    shards = shards.toDF(*shards.columns)
    scoring = index.scoring
    result_schema = (
        StructType([tokenized_queries.schema["item_id"]])
        .add("doc_id", "long")
        .add("score", "long")
    )

    def rank_shard(term_postings: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard_top_k(term_postings, shard, scoring, top)

    hits = (
        postings.groupBy(*group_keys)
        .cogroup(shards.groupBy(*group_keys))
        .applyInArrow(rank_shard, result_schema)
    )
    # Spark applies the per-item rank limit within each task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= top
    )


def benchmark_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item."""
    return search(
        build_index(read_documents(spark, data_dir)), read_benchmark(spark, data_dir)
    )


def _count_terms(block: TextBlock) -> list[np.ndarray]:
    is_term_byte = np.frombuffer(
        b" ".join([b"", *block.texts]).translate(LETTERS_AND_DIGITS), bool
    )
    starts = np.flatnonzero(is_term_byte[1:] > is_term_byte[:-1])
    return [np.diff(np.searchsorted(starts, block.offsets + np.arange(len(block) + 1)))]


def _extract_distinct_terms(block: TextBlock) -> list[pa.Array]:
    words = block.words(LETTERS_AND_DIGITS)
    text_idx, codes = np.unique(np.stack([words.owners(), words.codes]), axis=1)
    return [
        to_list_array(
            np.searchsorted(text_idx, np.arange(len(block) + 1)),
            words.distinct.take(codes),
        )
    ]


def _build_index_entries(block: TextBlock, compute_norms: partial) -> Iterator[dict]:
    """Yield the columns for a shard's document metadata row, then the columns for its term rows."""
    words = block.words(LETTERS_AND_DIGITS)
    order, strata, terms, postings = build_shard(
        words, compute_norms(np.diff(words.bounds))
    )
    doc_metadata = {"doc_ids": block.rows["doc_id"].take(order), **strata._asdict()}
    yield {
        name: to_list_array(np.array([0, len(values)]), values)
        for name, values in doc_metadata.items()
    }
    member_bounds = bounds_of(postings.sizes)[postings.term_bounds]
    runs = {
        name: to_list_array(
            member_bounds if name == "members" else postings.term_bounds,
            getattr(postings, name),
        )
        for name in _RUN_COLUMNS
    }
    yield {"term": terms, "df": np.diff(member_bounds), **runs}


def _search_shard_top_k(
    terms: pa.Table, shard: pa.Table, scoring: BM25Scoring, top: int
) -> pa.Table:
    """Return one shard's top-k documents for a block of queries, given the postings for their terms."""

    def flatten_column(table: pa.Table, name: str) -> pa.Array:
        return table[name].combine_chunks().flatten()

    def flatten_to_int64(table: pa.Table, name: str) -> np.ndarray:
        return flatten_column(table, name).to_numpy().astype(np.int64)

    def get_list_lengths(name: str) -> np.ndarray:
        return terms[name].combine_chunks().value_lengths().to_numpy()

    doc_ids = flatten_column(shard, "doc_ids")
    strata = Strata(*(flatten_to_int64(shard, name) for name in Strata._fields))
    postings = Postings(
        bounds_of(get_list_lengths("tfs")),
        *(flatten_to_int64(terms, name) for name in _RUN_COLUMNS),
    )
    id_order = np.lexsort(
        (
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
        )
    )
    items = pc.dictionary_encode(
        flatten_column(terms, "items").field("item_id"), null_encoding="encode"
    )
    hits = ShardSearch(
        strata, postings, terms["weight"].to_numpy(), np.argsort(id_order), scoring
    ).best(
        items.indices.to_numpy().astype(np.int64),
        np.repeat(np.arange(len(terms)), get_list_lengths("items")),
        top,
    )
    columns = [
        items.dictionary.take(hits.queries),
        doc_ids.take(hits.documents),
        pa.array(hits.scores),
    ]
    return pa.table(columns, names=["item_id", "doc_id", "score"])
