"""Tests for positive-unlabelled toxicity classification on synthetic text and held-out labels."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from starsouk.llm import queries
from starsouk.llm.corpus import read_table
from starsouk.llm.toxicity import (
    drop_toxic,
    train_from_labels,
    learn_toxicity,
    risk_gradient,
)
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text

# Synthetic stems used as placeholders for abusive words.
TOXIC_STEMS = ("zorbl", "grunk", "ñarfé")
VOCABULARY = random_text(0, 600).split()


def message(seed: int, is_toxic: bool, length: int = 60) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=length)
    return " ".join(
        words
        + [
            rng.choice(TOXIC_STEMS) + rng.choice(VOCABULARY)
            for _ in range(3 * is_toxic)
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    toxic = documents(spark, [message(-n, True) for n in range(1000, 1060)] + [None])
    unlabelled = documents(
        spark, [message(n, n % 4 == 0) for n in range(600)] + EDGE_CASE_TEXTS[:5]
    )
    return learn_toxicity(toxic, unlabelled, prior=0.25)


def test_non_negative_risk_gradient_matches_finite_differences():
    is_toxic, prior = np.arange(12) < 4, 0.3

    def compute_risks(logits):
        toxic_loss = np.logaddexp(0, -logits)
        clean_loss = np.logaddexp(0, logits)
        clean_risk = clean_loss[~is_toxic].mean() - prior * clean_loss[is_toxic].mean()
        return np.array([prior * toxic_loss[is_toxic].mean() + clean_risk, -clean_risk])

    typical_logits = np.linspace(-1, 1, 12)
    overfit_logits = np.where(is_toxic, 5.0, -5.0)
    for branch, logits in enumerate((typical_logits, overfit_logits)):
        assert (compute_risks(logits)[1] > 0) == branch
        numerical_gradient = [
            (compute_risks(logits + step) - compute_risks(logits))[branch] / 1e-7
            for step in np.eye(12) * 1e-7
        ]
        assert risk_gradient(logits, is_toxic, prior) == pytest.approx(
            numerical_gradient, abs=1e-5
        )


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    texts = [message(n, n % 2 == 0).upper() for n in range(5000, 5200)]
    scores = np.array(collect_by_doc_id(documents(spark, texts), model.score("text")))
    assert (scores[::2] >= 0.5).mean() > 0.97 and (scores[1::2] < 0.5).mean() > 0.97


def test_edge_case_texts_have_low_scores(spark, model):
    scores = collect_by_doc_id(documents(spark, EDGE_CASE_TEXTS), model.score("text"))
    assert all(0 <= score < 0.5 for score in scores)
    assert scores[0] == scores[1] == min(scores)


def test_filter_keeps_clean_rows_unchanged(spark, model):
    clean_rows = [(1, message(1, False), 0.9)] * 2 + [(None, None, None)]
    docs = spark.createDataFrame(
        [*clean_rows, (2, message(2, True), 0.0)],
        "doc_id int, text string, score double",
    )
    assert sorted(drop_toxic(docs, model).collect(), key=str) == clean_rows
    assert drop_toxic(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "marks", [[], [(0, 0), (1, None), (None, 0)], [(0, 1), (1, 0), (2, 0)]]
)
def test_flags_no_documents_with_insufficient_labels(spark, marks):
    docs = documents(spark, [None, "some text", "more text"])
    model = train_from_labels(
        docs, spark.createDataFrame(marks, "doc_id bigint, toxic int")
    )
    assert drop_toxic(docs, model).count() == 3


def test_heavily_duplicated_toxic_text_does_not_dominate_training(spark):
    duplicated_text = message(1, True, length=300) + " " + random_text(1, 900)
    examples = [(message(n, n % 4 == 0), int(n % 4 == 0)) for n in range(600)] + [
        (duplicated_text, 1)
    ] * 600
    texts, toxic_flags = zip(*examples)
    labels = spark.createDataFrame(
        list(enumerate(toxic_flags))[::3], "doc_id bigint, toxic int"
    )
    model = train_from_labels(documents(spark, texts), labels)
    unseen_docs = documents(spark, [message(n, n % 2 == 0) for n in range(5000, 5200)])
    scores = np.array(collect_by_doc_id(unseen_docs, model.score("text")))
    assert (scores[::2] >= 0.5).mean() > 0.97 and (scores[1::2] < 0.5).mean() > 0.97


def test_held_out_precision_and_recall(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir)
    rows = scored.join(
        read_table(spark, large_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == read_table(spark, large_dir, "documents").count()
    y_true, y_pred = np.array(
        [
            (row.toxic, row.predicted)
            for row in rows
            if row.held_out and row.toxic is not None
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.85 and y_true[y_pred == 1].mean() > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels = read_table(spark, small_dir, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    scores_before, scores_after = (
        collect_by_doc_id(queries.toxicity_scores(spark, d), "score")
        for d in (small_dir, tmp_path)
    )
    assert scores_before == pytest.approx(scores_after, abs=1e-6)
