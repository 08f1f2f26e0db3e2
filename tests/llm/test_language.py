"""Tests for rank-order language detection against a reference implementation and held-out data."""

from __future__ import annotations

from collections import Counter

import pytest

from starsouk.llm import queries
from starsouk.llm.corpus import read_table
from starsouk.llm.language import (
    DOCUMENT_PROFILE_SIZE,
    filter_by_language,
    train_language_model,
)
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text

ALPHABETS = {"aa": "abcdeilmnost", "bb": "aeéghiknrßuz", "cc": "абвгдеклмно"}
PROFILE_SIZE = 400


def reference_profile(texts: list[str | None], size: int) -> list[str]:
    joined = " ".join(text or "" for text in texts)
    words = "".join(c.lower()[0] if c.isalpha() else " " for c in joined).split()
    counts = Counter(
        f" {word} "[pos : pos + n]
        for word in words
        for n in (1, 2, 3)
        for pos in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def training_texts(lang: str) -> list[str]:
    return [random_text(n, 80, ALPHABETS[lang]) for n in range(12)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, text) for lang in ALPHABETS for text in training_texts(lang)]
    rows += [(None, "no language"), ("aa", None), ("dd", "1234")]
    return train_language_model(
        spark.createDataFrame(rows, "lang string, text string"), PROFILE_SIZE
    )


def test_predictions_match_reference_out_of_place_distance(spark, model):
    ranks_by_lang = {
        lang: {
            ngram: rank
            for rank, ngram in enumerate(
                reference_profile(training_texts(lang), PROFILE_SIZE)
            )
        }
        for lang in ALPHABETS
    }
    texts = EDGE_CASE_TEXTS + [
        random_text(99, 30, alphabet).title() for alphabet in ALPHABETS.values()
    ]
    predictions = collect_by_doc_id(documents(spark, texts), model.predict("text"))
    for text, prediction in zip(texts, predictions):
        profile = reference_profile([text], DOCUMENT_PROFILE_SIZE)
        if not profile:
            assert prediction == ("und", 0, 0)
            continue
        (best_dist, lang), (second_dist, _), _ = sorted(
            (
                sum(
                    abs(ranks[g] - n) if g in ranks else PROFILE_SIZE
                    for n, g in enumerate(profile)
                ),
                lang,
            )
            for lang, ranks in ranks_by_lang.items()
        )
        assert prediction.lang == lang
        assert prediction[1:] == pytest.approx(
            (1 - best_dist / second_dist, 1 - best_dist / len(profile) / PROFILE_SIZE)
        )
    assert [prediction.lang for prediction in predictions[-3:]] == list(ALPHABETS)


def test_filter_drops_documents_with_unrecognised_language(spark, model):
    known = [(None, random_text(50, 20, ALPHABETS["aa"]), "zz")] * 2
    known += [(1, random_text(51, 20, ALPHABETS["cc"]), None)]
    unknown = [
        (2, None, "aa"),
        (3, "", "aa"),
        (4, "12 + 34", "aa"),
        (5, "漢字かな 한글", "aa"),
    ]
    docs = spark.createDataFrame(
        known + unknown, "doc_id int, text string, lang string"
    )
    assert Counter(filter_by_language(docs, model).collect()) == Counter(known)
    assert filter_by_language(docs, model, ["cc"]).collect() == known[2:]
    assert filter_by_language(docs.limit(0), model).isEmpty()


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(spark.createDataFrame([], "lang string, text string"))
    assert collect_by_doc_id(
        documents(spark, ["some text"]), model.predict("text")
    ) == [("und", 0, 0)]


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = queries.language_predictions(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(is_correct) > 200 and sum(is_correct) > 0.99 * len(is_correct)
