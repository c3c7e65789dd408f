import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorhouse.llm.blocks import TextBlock
from sensorhouse.llm.corpus import read_labels
from sensorhouse.llm.quality import (
    fit_quality_model,
    quality_scores,
    score_quality,
    build_term_vectors,
)
from sensorhouse.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_with_conflicting_columns,
    documents,
    random_text,
    write_corpus,
)
from tests.support import to_multiset

ROWS = [
    (
        n,
        (
            random_text(n, 30 + n)
            if n % 3
            else random_text(n, 30 + n).upper().replace(" ", "!! ")
        ),
    )
    for n in range(90)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(90)]


def test_held_out_recall_is_high_for_both_classes(spark, large_dir):
    eval_df = (
        quality_scores(spark, large_dir)
        .filter("held_out")
        .join(read_labels(spark, large_dir), "doc_id")
    )
    recalls = (
        eval_df.groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.95 for _, recall in recalls)


def test_scores_match_weighted_knn_vote(spark):
    noisy_labels = create_small_df(
        spark, "doc_id long, quality int", [(n, n % 2) for n in range(90)]
    )
    model = fit_quality_model(
        documents(spark, ROWS), noisy_labels, most_examples=50, dimensions=8
    )
    assert model.vectors.shape == (50, 8)
    for text, score in score_quality(
        documents(spark, ROWS), model, neighbours=5, keep=["text"]
    ).collect():
        vector = (
            build_term_vectors(TextBlock(pa.record_batch({"text": [text]})))[0]
            - model.center
        ) @ model.axes
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(similarities)[-5:]
        assert score == pytest.approx(
            np.average(model.labels[nearest], weights=similarities[nearest].clip(0)),
            abs=1e-4,
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {n for n, _ in ROWS if zlib.crc32(str(n).encode()) % 5 == 0}
    flipped_labels = [
        (n, 1 - label if n in held_out_ids else label) for n, label in LABELS
    ]
    baseline = to_multiset(
        quality_scores(spark, write_corpus(spark, tmp_path / "a", ROWS, labels=LABELS))
    )
    assert baseline == to_multiset(
        quality_scores(
            spark, write_corpus(spark, tmp_path / "b", ROWS, labels=flipped_labels)
        )
    )
    assert {
        (n, is_held_out, predicted) for n, is_held_out, _, predicted in baseline
    } == {(n, n in held_out_ids, label) for n, label in LABELS}


def test_vote_includes_all_tied_neighbours(spark):
    docs = documents(
        spark, [(1, "same text"), (2, "same text"), (3, "same text"), (4, "OTHER!!")]
    )
    model = fit_quality_model(
        docs,
        create_small_df(
            spark, "doc_id long, quality int", [(1, 1), (2, 0), (3, 0), (4, 1)]
        ),
    )
    assert to_multiset(score_quality(docs, model, neighbours=1, keep=())) == {
        (0.333333,): 3,
        (1.0,): 1,
    }


@pytest.mark.parametrize(
    "labels, only_score",
    [([], 0.5), ([(1000, 1)], 1.0), ([*LABELS, (1000, 0), (2001, 1)], None)],
)
def test_edge_case_rows_and_labels(spark, labels, only_score):
    docs = make_docs_with_conflicting_columns(spark, ROWS + EDGE_CASE_ROWS)
    labels = create_small_df(
        spark,
        "doc_id long, quality int",
        [*labels, *labels[:5], (None, 1), (1, None), (-5, 0)],
    )
    scores = [
        row.score
        for row in score_quality(
            docs, fit_quality_model(docs, labels), keep=docs.columns
        ).collect()
    ]
    assert len(scores) == len(ROWS + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert only_score is None or set(scores) == {only_score}


def test_empty_table(spark, tmp_path):
    assert (
        quality_scores(
            spark, write_corpus(spark, tmp_path, [], labels=LABELS)
        ).collect()
        == []
    )
