"""Tests for prefix token counts, verified by encoding each prefix with SentencePiece."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit, struct

from starsouk.llm import queries, token_counts
from starsouk.llm.corpus import read_table
from starsouk.llm.words import WordCache
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    toy_model,
    toy_texts,
)


def test_prefix_counts_match_sentencepiece(spark, piece_model):
    rng = random.Random(1)
    processor = piece_model.processor()
    fragments = [piece.replace("▁", " ") for piece in piece_model.pieces[259:9000]]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=12)) for _ in range(400)
    ]
    texts += ["".join(rng.choices("  ▁a=-\r\n😀é", k=40)) for _ in range(400)]
    prefix_counts = collect_by_doc_id(
        documents(spark, texts), token_counts.prefix_token_counts("text", piece_model)
    )
    for text, counts in zip((text or "" for text in texts), prefix_counts):
        assert len(counts) == len(text) + 1
        lengths = [
            *range(min(len(text), 400)),
            *rng.choices(range(len(counts)), k=5),
            len(text),
        ]
        assert [counts[n] for n in lengths] == [
            len(processor.encode(text[:n])) for n in lengths
        ], text


def test_consecutive_unknown_characters_are_one_token_without_byte_fallback(
    spark, tmp_path
):
    model, texts = toy_model(tmp_path), toy_texts()
    processor = model.processor()
    expected = [
        [len(processor.encode(text[:n])) for n in range(len(text) + 1)]
        for text in texts
    ]
    prefix_counts = collect_by_doc_id(
        documents(spark, texts), token_counts.prefix_token_counts("text", model)
    )
    assert prefix_counts == expected


def test_token_budget_helpers_use_prefix_counts(spark, piece_model):
    text = "Internationalization is understanding 字 😀 itself"
    counts = [
        len(piece_model.processor().encode(text[:n])) for n in range(len(text) + 1)
    ]
    assert counts != sorted(counts)
    budgets = range(counts[-1] + 60)
    docs = documents(spark, [text] * len(budgets)).withColumn("counts", lit("clash"))
    docs = docs.withColumn(
        "counts", token_counts.prefix_token_counts("text", piece_model)
    )
    results_col = struct(
        token_counts.truncate("text", "counts", col("doc_id")),
        token_counts.tokens_in_prefix("counts", col("doc_id")),
        token_counts.total_tokens("counts"),
        token_counts.longest_prefix_within("counts", -1),
    )
    for n, actual in zip(budgets, collect_by_doc_id(docs, results_col)):
        max_prefix_len = max(
            length for length, count in enumerate(counts) if count <= n
        )
        assert tuple(actual) == (
            text[:max_prefix_len],
            counts[min(n, len(text))],
            counts[-1],
            None,
        )


def test_empty_input_returns_no_rows(spark, piece_model):
    assert (
        collect_by_doc_id(
            documents(spark, []), token_counts.prefix_token_counts("text", piece_model)
        )
        == []
    )


def test_word_cache_returns_correct_values_when_full():
    cache = WordCache(
        lambda words: [word.encode("utf-32-le") for word in words], capacity=2
    )
    for words in (["a", "bc", "a", "d"], ["e", "d", "bc"], [], ["a", "fgh"]):
        values, offsets = cache.look_up(pa.array(words, pa.string()))
        assert "".join(map(chr, values)) == "".join(words)
        assert np.diff(offsets).tolist() == list(map(len, words))


def test_sample_corpus_counts(spark, medium_dir, piece_model):
    processor = piece_model.processor()
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.token_counts(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert any(row.over_limit for row in rows)
    for row in rows:
        text = texts[row.doc_id]
        num_tokens = len(processor.encode(text))
        assert row[1:4] == (len(text.encode()), num_tokens, num_tokens > 4096)
        assert len(processor.encode(text[: row.fitting_chars])) <= 4096
        assert (
            not row.over_limit
            or len(processor.encode(text[: row.fitting_chars + 1])) > 4096
        )
