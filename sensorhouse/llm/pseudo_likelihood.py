"""Score documents by masked pseudo-likelihood (Salazar et al., 2020), using a model trained on the corpus.

The model is class-based: a token's probability given its context is the probability of its cell (token
class), predicted by a :class:`WindowNetwork`, times its relative frequency within that cell. Each
frequent token has a dedicated cell.
Counts for the head of the vocabulary are broadcast to tasks; counts for the tail stay in a DataFrame.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import zero_if_null
from sensorhouse.llm.blocks import (
    WORDS_AND_MARKS,
    TextBlock,
    to_list_array,
    to_struct_array,
    map_texts,
    iter_text_blocks,
)
from sensorhouse.llm.corpus import (
    read_documents,
    make_unique_column_name,
    text_or_empty,
)
from sensorhouse.llm.vocabulary import (
    BRANCHING,
    OWN_TOKENS,
    Vocabulary,
    build_vocabulary,
    extract_affixes,
)
from sensorhouse.llm.window_network import NetworkConfig, WindowNetwork
from sensorhouse.sources.staging import stage

# In a context window, each frequent token has its own symbol; other tokens are bucketed by their last two bytes.
SUFFIX_SYMBOLS = 1021
BOUNDARY_SYMBOL = OWN_TOKENS + SUFFIX_SYMBOLS

NETWORK_SHAPE = NetworkConfig(BOUNDARY_SYMBOL + 1, BRANCHING)

# Deliberately not a power of two, which would cause cache conflicts between matrix rows.
_BATCH_TOKENS = 4080

# Fixed-point resolution for averaging model replicas, so the result is independent of summation order.
_WEIGHT_UNIT = 2.0**-48


class LanguageModel(NamedTuple):
    """A trained language model. ``counts`` holds the ``hash`` and frequency ``n`` of every token in the corpus."""

    vocabulary: Vocabulary
    weights: np.ndarray
    counts: DataFrame


class MaskedExamples(NamedTuple):
    """One example per token in a block: its text index, context symbols, cell and within-cell log probability.

    Tail tokens are assigned a count of 1 at this stage. ``tail_hashes`` lists them in order of occurrence.
    """

    owners: np.ndarray
    contexts: np.ndarray
    cells: np.ndarray
    log_shares: np.ndarray
    tail_owners: np.ndarray
    tail_hashes: np.ndarray


def build_masked_examples(block: TextBlock, vocabulary: Vocabulary) -> MaskedExamples:
    tokens = block.words(WORDS_AND_MARKS)
    hashes, (suffixes, prefixes) = tokens.distinct_hashes().view(
        np.int64
    ), extract_affixes(block, tokens)
    vocab_indices = vocabulary.entries(hashes)
    cells = vocabulary.cells(
        vocabulary.ranks[vocab_indices], suffixes, prefixes
    ).astype(np.int16)
    symbols = np.where(
        cells < OWN_TOKENS, cells, OWN_TOKENS + suffixes % SUFFIX_SYMBOLS
    )
    log_probs = np.log(vocabulary.counts[vocab_indices] / vocabulary.cell_totals[cells])

    text_ids = tokens.owners()
    codes = tokens.codes.astype(np.intp)
    radius = NETWORK_SHAPE.radius
    positions = np.arange(len(text_ids)) + radius * (text_ids + 1)
    padded = np.full(
        len(text_ids) + radius * (len(block) + 1) + 1, BOUNDARY_SYMBOL, np.int16
    )
    padded[positions] = symbols.astype(np.int16).take(codes)
    contexts = np.delete(
        sliding_window_view(padded, 2 * radius + 1), radius, axis=1
    ).take(positions - radius, axis=0)
    is_tail = (vocab_indices == len(vocabulary.hashes))[codes]
    return MaskedExamples(
        text_ids,
        contexts,
        cells[codes],
        log_probs[codes],
        text_ids[is_tail],
        hashes[codes[is_tail]],
    )


def fit_language_model(
    docs: DataFrame,
    *,
    most_tokens: int = 2**18,
    n_rounds: int = 3,
    shard_bytes: int = 2**24,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Train for one epoch, masking and predicting every token of every distinct text once.

    Texts are hash-partitioned into shards of about ``shard_bytes``, which are split across ``n_rounds``
    rounds. In each round, every shard trains a replica of the network on its sorted texts, and Spark
    averages the replicas, weighted by token count. The model therefore depends only on the texts, not on
    their order, ids or input partitioning. Long texts are never split across shards.

    Token counts cover all rows, including duplicates. Counts for the ``most_tokens`` most frequent tokens
    are broadcast and the rest are joined; this cutoff does not affect scores. An empty corpus produces a
    model that gives all tokens the same probability.
    """
    vocabulary, counts = build_vocabulary(docs, most_tokens)
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    weights = NETWORK_SHAPE.initial_weights(vocabulary.cell_totals, seed)
    n_bytes = docs.agg(zero_if_null(F.sum(F.octet_length("text")))).first()[0]
    shard_id = F.pmod(
        F.xxhash64("text"), F.lit(n_rounds * (n_bytes // (n_rounds * shard_bytes) + 1))
    )
    for round_index in range(n_rounds):
        texts = docs.select(text_or_empty().alias("text")).filter(
            shard_id % n_rounds == round_index
        )
        # collect_set deduplicates map-side, so one shuffle both removes duplicates and groups by shard.
        shards = texts.groupBy(shard_id.alias("shard")).agg(
            F.collect_set("text").alias("texts")
        )
        texts = shards.select(F.explode("texts").alias("text"), "shard")
        weights = _train_round(
            texts, vocab_broadcast, weights, learning_rate / (round_index + 1), seed
        )
    return LanguageModel(vocabulary, weights, counts)


def score_documents(
    docs: DataFrame, model: LanguageModel, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``n_tokens``, the total conditional ``log_likelihood`` and the ``perplexity`` of each row.

    Tokens are runs of letters and digits, or of punctuation, with ASCII letters lowercased. Each is
    predicted from the two tokens on either side within the same text. Scores use the natural logarithm.
    Unseen tokens are assigned a count of 1.

    Rows are scored independently, so null or duplicate ids have no effect. A text with no tokens has a
    log-likelihood of 0 and a null perplexity. Long texts are not split, and scoring one takes roughly
    30 times its size in task memory.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model.vocabulary))
    score_fn = partial(_score_block, vocab_broadcast, model.weights)
    id_col, tail_col, correction_col = (
        make_unique_column_name(docs, name) for name in ("row", "tail", "gain")
    )
    schema = f"n_tokens long, log_likelihood double, {tail_col} array<struct<hash: long, uses: long>>"
    scored = stage(
        map_texts(docs, lambda: score_fn, schema, keep).withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )

    # Tail tokens were scored with a count of 1, so add log(n) per occurrence to reflect their actual count n.
    # Use sort-merge joins: the counts and corrections grow with the corpus and must not be broadcast.
    tail_counts = scored.select(id_col, F.inline(tail_col)).join(
        model.counts.filter("n > 1").hint("merge"), "hash"
    )
    corrections = tail_counts.groupBy(id_col).agg(
        F.sum(F.col("uses") * F.log("n")).alias(correction_col)
    )
    scored = scored.drop(tail_col).join(corrections.hint("merge"), id_col, "left")
    scored = scored.withColumn(
        "log_likelihood",
        F.col("log_likelihood") + F.coalesce(correction_col, F.lit(0.0)),
    ).drop(id_col, correction_col)
    return scored.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on all documents and return each document's pseudo-log-likelihood and pseudo-perplexity."""
    docs = read_documents(spark, data_dir)
    return score_documents(docs, fit_language_model(docs))


def _train_round(
    texts: DataFrame,
    shared: Broadcast,
    weights: np.ndarray,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    scale = _WEIGHT_UNIT * Vocabulary(*shared.value).cell_totals.sum()

    def train_replica(shard: pa.Table) -> pa.Table:
        vocabulary = Vocabulary(*shared.value)
        network = WindowNetwork(NETWORK_SHAPE, weights)
        rng, n_tokens = np.random.default_rng(seed), 0
        for block in iter_text_blocks(
            shard.sort_by("text").combine_chunks().to_batches()
        ):
            examples = build_masked_examples(block, vocabulary)
            order = rng.permutation(len(examples.cells))
            for start in range(0, len(order), _BATCH_TOKENS):
                batch = order[start : start + _BATCH_TOKENS]
                network.learn(
                    examples.contexts.take(batch, axis=0),
                    examples.cells[batch],
                    learning_rate,
                )
            n_tokens += len(order)
        scaled_weights = np.rint(
            network.weights.astype(np.float64) * n_tokens / scale
        ).astype(np.int64)
        return pa.table(
            {
                "place": np.arange(len(weights) + 1),
                "value": np.append(scaled_weights, n_tokens),
            }
        )

    replicas = texts.groupBy("shard").applyInArrow(
        train_replica, "place long, value long"
    )
    sums = (
        replicas.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    return (sums[:-1] * scale / sums[-1]).astype(np.float32) if sums.any() else weights


def _score_block(
    shared: Broadcast, weights: np.ndarray, block: TextBlock
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    network = WindowNetwork(NETWORK_SHAPE, weights)
    text_ids, contexts, cells, scores, tail_text_ids, tail_hashes = (
        build_masked_examples(block, Vocabulary(*shared.value))
    )
    for batch in np.split(
        np.argsort(cells, kind="stable"), range(0, len(cells), _BATCH_TOKENS)
    )[1:]:
        scores[batch] += network.log_probabilities(
            contexts.take(batch, axis=0), cells[batch]
        )
    tail_counts = _count_tokens_per_text(tail_text_ids, tail_hashes, len(block))
    return (
        np.bincount(text_ids, minlength=len(block)),
        np.bincount(text_ids, scores, minlength=len(block)),
        tail_counts,
    )


def _count_tokens_per_text(
    text_ids: np.ndarray, hashes: np.ndarray, n_texts: int
) -> pa.Array:
    """Count the given tokens per text, returning each distinct ``hash`` with its count in ``uses``."""
    unique_hashes, codes = np.unique(hashes, return_inverse=True)
    pair_keys, counts = np.unique(
        text_ids * len(unique_hashes) + codes, return_counts=True
    )
    pair_text_ids, codes = np.divmod(pair_keys, max(len(unique_hashes), 1))
    return to_list_array(
        np.searchsorted(pair_text_ids, np.arange(n_texts + 1)),
        to_struct_array(hash=unique_hashes[codes], uses=counts),
    )
