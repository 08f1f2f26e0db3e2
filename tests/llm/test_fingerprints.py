"""Tests for closed syncmer anchors, fingerprint similarity and duplicate span detection."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from starsouk.llm.characters import GOLDEN_GAMMA
from starsouk.llm.fingerprints import (
    KMER_LENGTH,
    SMER_LENGTH,
    syncmer_anchors,
    find_duplicate_spans,
    fingerprint,
    jaccard_similarity,
)
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text


def reference_positions(data: bytes, k: int, s: int) -> list[int]:
    smer_hashes = [
        int.from_bytes(data[pos : pos + s], "little") * int(GOLDEN_GAMMA) % 2**64
        for pos in range(len(data))
    ]
    windows = (
        (pos, smer_hashes[pos : pos + k - s + 1]) for pos in range(len(data) - k + 1)
    )
    return [pos for pos, window in windows if min(window) in (window[0], window[-1])]


@pytest.mark.parametrize("k, s", [(KMER_LENGTH, SMER_LENGTH), (9, 8), (5, 1)])
def test_anchors_match_reference_closed_syncmers(spark, k, s):
    hash_by_kmer = {}
    for text, anchors in zip(
        EDGE_CASE_TEXTS,
        collect_by_doc_id(
            documents(spark, EDGE_CASE_TEXTS), syncmer_anchors("text", k, s)
        ),
    ):
        data = (text or "").encode()
        expected = reference_positions(data, k, s)
        assert anchors.positions == (expected or [0] * bool(data))
        assert len(anchors.hashes) == len(anchors.positions)
        assert all(
            next_pos - pos <= k - s for pos, next_pos in zip(expected, expected[1:])
        )
        for pos, kmer_hash in zip(expected, anchors.hashes):
            assert hash_by_kmer.setdefault(data[pos : pos + k], kmer_hash) == kmer_hash
    assert len(set(hash_by_kmer.values())) == len(hash_by_kmer)


def test_anchors_are_context_independent(spark):
    passage = random_text(3, 60)
    texts = [passage, f"{random_text(4, 9)}é{passage}{random_text(5, 9)}"]
    standalone, embedded = collect_by_doc_id(
        documents(spark, texts), fingerprint(syncmer_anchors("text"))
    )
    assert set(standalone) < set(embedded)


def test_jaccard_similarity_of_anchor_sets(spark):
    text = random_text(6, 400)
    pairs = [
        (text, text),
        (text, text[:1950] + random_text(7, 100)),
        (text, random_text(8, 400)),
    ]
    pairs += [(None, ""), ("", "a"), ("a", "a"), ("a", "b")]
    df = spark.createDataFrame(pairs, "hashes string, positions string")
    fingerprints = df.select(
        *(fingerprint(syncmer_anchors(name)).alias(name) for name in df.columns)
    )
    rows = fingerprints.select("*", jaccard_similarity("hashes", "positions")).collect()
    for left, right, similarity in rows:
        union = {*left, *right}
        assert similarity == pytest.approx(
            len({*left} & {*right}) / len(union) if union else 1
        )
    assert [round(row[2], 1) for row in rows] == [1, 0.6, 0, 1, 0, 1, 0]


def test_duplicate_spans_reference_first_occurrence(spark, as_at_scale):
    passage = random_text(9, 60)
    texts = [None, ""] + [
        f"{random_text(n, n % 7 + 3)}|{passage}|{random_text(-n - 999, 8)}"
        for n in range(10, 90)
    ]
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id = 5")).withColumn("position", lit("clash"))
    spans = find_duplicate_spans(docs).collect()
    assert sorted(span.doc_id for span in spans) == list(range(3, len(texts)))
    for span in spans:
        span_text = texts[span.doc_id][span.begin : span.end]
        assert span.source_id == 2 and texts[2][span.source_begin :].startswith(
            span_text
        )
        assert len(span_text) >= len(passage) - 2 * (KMER_LENGTH - SMER_LENGTH)


def test_empty_input_returns_no_rows(spark):
    assert collect_by_doc_id(documents(spark, []), syncmer_anchors("text")) == []
    assert find_duplicate_spans(documents(spark, [])).isEmpty()


def test_rejects_invalid_syncmer_lengths(spark):
    with pytest.raises(ValueError):
        syncmer_anchors("text", 8, 8)
