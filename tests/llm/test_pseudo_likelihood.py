import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorhouse.llm.corpus import read_documents
from sensorhouse.llm.pseudo_likelihood import (
    BOUNDARY_SYMBOL,
    SUFFIX_SYMBOLS,
    NETWORK_SHAPE,
    fit_language_model,
    pseudo_likelihood_scores,
    score_documents,
)
from sensorhouse.llm.vocabulary import N_CELLS, N_SLOTS, OWN_TOKENS
from sensorhouse.llm.window_network import NetworkConfig, WindowNetwork
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_with_conflicting_columns,
    documents,
    huge_text,
    random_text,
    write_corpus,
)


def mean_log_likelihood(docs, model) -> float:
    return (
        score_documents(docs, model)
        .agg(F.sum("log_likelihood") / F.sum("n_tokens"))
        .first()[0]
    )


def log_likelihoods_by_doc(docs, model) -> dict:
    return dict(
        score_documents(docs, model).select("doc_id", "log_likelihood").collect()
    )


def test_gradient_matches_finite_differences():
    config = NetworkConfig(n_symbols=5, branching=(2, 3, 2), embedding=2, hidden=4)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(config.initial_weights(np.ones(12), 0)))
    contexts = rng.integers(5, size=(20, 4))
    targets = rng.integers(12, size=20)

    def loss(params):
        return (
            -WindowNetwork(config, params).log_probabilities(contexts, targets).mean()
        )

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-3
        for step in 1e-3 * np.eye(len(weights))
    ]
    assert WindowNetwork(config, weights).gradient(contexts, targets) == pytest.approx(
        numerical_gradient, abs=5e-3
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    docs = read_documents(spark, small_dir)
    model = fit_language_model(docs.filter("doc_id % 5 != 0").repartition(3))
    unigram_model = model._replace(
        weights=NETWORK_SHAPE.initial_weights(model.vocabulary.cell_totals, 0)
    )
    held_out = docs.filter("doc_id % 5 = 0")
    assert (
        mean_log_likelihood(held_out, model)
        > mean_log_likelihood(held_out, unigram_model) + 0.1
    )


def test_predictions_use_bidirectional_context(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join(f"a{k} b{k}" for k in rng.choices(range(8), k=300)))
        for n in range(600)
    ]
    model = fit_language_model(documents(spark, rows).coalesce(2))
    eval_docs = documents(
        spark, [(0, "a1 b1 a2 b2 a3 b3 " * 20), (1, "a1 b2 a2 b3 a3 b1 " * 20)]
    )
    matched_ppl, mismatched_ppl = (
        row.perplexity
        for row in score_documents(eval_docs, model).orderBy("doc_id").collect()
    )
    # With left context only, every second token would have eight candidates, giving a perplexity of 2.8.
    assert matched_ppl < 1.5 and mismatched_ppl > 10


def test_context_distinguishes_words_in_same_class(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join(f"a{k} b{k}" for k in rng.choices(range(200), k=1000)))
        for n in range(1000)
    ]
    texts = [" ".join(f"a{k} b{k}" for k in range(200))]
    (result,) = score_documents(
        documents(spark, enumerate(texts)), fit_language_model(documents(spark, rows))
    ).collect()
    # The 400 words share 32 classes, so even perfect class prediction alone would give a perplexity above 12.
    assert result.perplexity < 6


def test_model_and_scores_are_independent_of_partitioning(spark, small_dir):
    partitioned_dfs = [read_documents(spark, small_dir).repartition(n) for n in (2, 32)]
    models = [
        fit_language_model(docs, shard_bytes=2**18, most_tokens=n)
        for docs, n in zip(partitioned_dfs, (2000, 2**18))
    ]
    scores_2_parts, scores_32_parts = (
        log_likelihoods_by_doc(docs, model)
        for docs, model in zip(partitioned_dfs, models)
    )
    assert np.array_equal(
        models[0].weights, models[1].weights
    ) and scores_2_parts == pytest.approx(scores_32_parts, rel=1e-6)


def test_scores_match_per_token_reference_with_trained_weights(spark, tiny_dir):
    def tokenize(text):
        return re.findall(
            rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+", (text or "").encode().lower()
        )

    def encode_prefix(token):
        return int.from_bytes((token * 2)[:2])

    def get_cell_id(token):
        suffix_class = (model.vocabulary.ending_cuts < encode_prefix(token[::-1])).sum()
        slot = (model.vocabulary.beginning_cuts < encode_prefix(token)).sum()
        return top_token_ids.get(token, OWN_TOKENS + suffix_class * N_SLOTS + slot)

    def predict_cell_probs(context):
        features = np.append(
            np.maximum(hidden @ embeddings[context].ravel() + bias[:, 0], 0), 1
        )
        probabilities = np.ones(1)
        for exp_logits in (np.exp(level @ features) for level in levels):
            probabilities = (
                probabilities[:, None]
                * exp_logits
                / exp_logits.sum(axis=1, keepdims=True)
            ).ravel()
        return probabilities

    def log_likelihood(tokens):
        symbols = [
            top_token_ids.get(
                token, OWN_TOKENS + encode_prefix(token[::-1]) % SUFFIX_SYMBOLS
            )
            for token in tokens
        ]
        padded = [BOUNDARY_SYMBOL] * 2 + symbols + [BOUNDARY_SYMBOL] * 2
        cell_probs = [
            predict_cell_probs(padded[pos : pos + 2] + padded[pos + 3 : pos + 5])
            for pos in range(len(tokens))
        ]
        return sum(
            math.log(p[get_cell_id(t)] * (counts[t] or 1) / cell_totals[get_cell_id(t)])
            for p, t in zip(cell_probs, tokens)
        )

    docs = read_documents(spark, tiny_dir)
    texts = [row.text for row in docs.collect()]
    model = fit_language_model(docs, most_tokens=1500)
    embeddings, hidden, bias, *levels = NETWORK_SHAPE.split(
        model.weights.astype(np.float64)
    )
    counts = Counter(token for text in texts for token in tokenize(text))
    ranked_tokens = sorted(
        counts,
        key=lambda token: (-counts[token], xxhash.xxh3_64_intdigest(token) ^ 2**63),
    )
    top_token_ids = {
        token: rank for rank, token in enumerate(ranked_tokens[:OWN_TOKENS])
    }
    cell_totals = Counter(range(OWN_TOKENS, N_CELLS))
    for token, count in counts.items():
        cell_totals[get_cell_id(token)] += count
    assert counts[ranked_tokens[1600]] > 1 and np.abs(levels[-1][..., :-1]).max() > 0.1

    eval_texts = [*texts[:40], random_text(0, 50)]
    actual = log_likelihoods_by_doc(documents(spark, enumerate(eval_texts)), model)
    assert actual == pytest.approx(
        {n: log_likelihood(tokenize(text)) for n, text in enumerate(eval_texts)},
        rel=1e-5,
    )

    # For a fixed context, the probabilities of all seen tokens plus one unseen token per shared cell sum to 1.
    single_token_scores = score_documents(
        documents(spark, enumerate(map(bytes.decode, counts))), model
    )
    unseen_mass = sum(
        p / cell_totals[cell]
        for cell, p in enumerate(predict_cell_probs([BOUNDARY_SYMBOL] * 4))
        if cell >= OWN_TOKENS
    )
    assert single_token_scores.agg(F.sum(F.exp("log_likelihood"))).first()[
        0
    ] + unseen_mass == pytest.approx(1, abs=1e-4)


def test_tokens_outside_broadcast_vocabulary_use_exact_counts(spark):
    counts = {f"w{n}": 100 - n // 20 for n in range(2000)}
    text = " ".join(word for word, count in counts.items() for _ in range(count))
    model = fit_language_model(documents(spark, [(1, text)]), most_tokens=1400)
    unigram_model = model._replace(
        weights=NETWORK_SHAPE.initial_weights(model.vocabulary.cell_totals, 0)
    )
    texts = [*counts, "w1500 w0 w1500 w1960 unseen", "w1600 w1600", "w1600 w1600"]
    result = score_documents(
        documents(spark, [(None, text) for text in texts]), unigram_model, keep=["text"]
    ).collect()
    assert sorted(row.text for row in result) == sorted(texts)
    total = sum(counts.values()) + N_CELLS - OWN_TOKENS
    for row in result:
        expected = sum(
            math.log(counts.get(word, 1) / total) for word in row.text.split()
        )
        assert row.log_likelihood == pytest.approx(expected, abs=1e-3)


def test_fits_and_scores_huge_text_without_truncation(spark):
    docs = documents(spark, [(1, huge_text())])
    assert score_documents(docs, fit_language_model(docs)).first().n_tokens == len(
        huge_text().split()
    )


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS, []])
def test_edge_case_rows(spark, training):
    model = fit_language_model(make_docs_with_conflicting_columns(spark, training))
    scores = score_documents(
        make_docs_with_conflicting_columns(spark, EDGE_CASE_ROWS),
        model,
        keep=("doc_id", "n_tokens"),
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        -math.inf < row.log_likelihood <= 0 for row in scores
    )
    assert {row[1:] for row in scores if row.doc_id in (1000, 1001, 1002)} == {
        (0, 0, None)
    }
    assert (
        len({round(row.log_likelihood, 2) for row in scores if row.doc_id == 2000}) == 1
    )


def test_empty_table(spark, tmp_path):
    assert (
        pseudo_likelihood_scores(spark, write_corpus(spark, tmp_path, [])).collect()
        == []
    )
