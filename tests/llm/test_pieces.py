"""Tests for normalisation, token spans and decoding against the SentencePiece library."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer

from starsouk.llm import pieces, queries
from starsouk.llm.corpus import read_table
from starsouk.llm.piece_model import PieceModel
from starsouk.llm.token_counts import prefix_token_counts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    toy_model,
    toy_texts,
)


@pytest.fixture(scope="module")
def folding_model(piece_model, tmp_path_factory) -> PieceModel:
    """Copy `piece_model`, adding SentencePiece's compiled NFKC rules and whitespace collapsing."""
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    path = tmp_path_factory.mktemp("model") / "folding.model"
    path.write_bytes(piece_model.serialized + normalizer.serialized_model_proto())
    return PieceModel.load(str(path))


def mixed_texts() -> list[str | None]:
    rng = random.Random(1)
    chars = [*"ab  éﬁ①㍿ｶﾞ ​\t\n\x01▁字😀¨"]
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(chars, k=rng.randint(1, 12))) for _ in range(1500)
    ]


def assert_matches_library(spark, model: PieceModel, texts: list[str | None]) -> None:
    processor = model.processor()
    for text, actual in zip(
        texts,
        collect_by_doc_id(documents(spark, texts), pieces.round_trip("text", model)),
    ):
        expected = processor.encode_as_offset_mapping((text or "").encode())
        assert actual.ids == expected["ids"], text
        assert list(zip(actual.begins, actual.ends)) == expected["offsets"], text
        assert actual.decoded == processor.decode(actual.ids)


@pytest.mark.parametrize("name", ["piece_model", "folding_model"])
def test_ids_spans_and_decoding_match_sentencepiece(spark, request, name):
    assert_matches_library(spark, request.getfixturevalue(name), mixed_texts())


@pytest.mark.parametrize(
    "options",
    [{}, {"is_bpe": False}, {"symbols": ["<x>", "<x><"]}, {"space_as_suffix": True}],
)
def test_handles_unknown_characters_and_model_variants(spark, tmp_path, options):
    assert_matches_library(spark, toy_model(tmp_path, **options), toy_texts())


def test_spans_map_to_original_text_before_normalisation(spark, folding_model):
    text = "  ﬁne   ｗｏｒｄ "
    (encoded,) = collect_by_doc_id(
        documents(spark, [text]), pieces.encode("text", folding_model)
    )
    assert [folding_model.pieces[n] for n in encoded.ids] == ["▁fine", "▁word"]
    spans = [
        text.encode()[begin:end].decode()
        for begin, end in zip(encoded.begins, encoded.ends)
    ]
    assert spans == ["ﬁne", "   ｗｏｒｄ"]


def test_normalizer_applies_longest_match_and_skips_nested_matches(folding_model):
    text = "aｶﾞｶe\u0301".encode()
    matches = folding_model.normalizer.rules.longest_matches(text)
    assert matches[1] == (7, "ガ".encode()) and 4 in matches and 0 not in matches
    normalized, source_offsets = folding_model.normalizer.normalize(text)
    assert normalized.decode() == "▁aガカ\u00e9"
    assert source_offsets.tolist() == [0, 0, 0, 0, 1, 1, 1, 7, 7, 7, 10, 10, 13]


def test_encode_decode_round_trip(spark, piece_model):
    texts = [text for text in EDGE_CASE_TEXTS if "▁" not in (text or "")]
    docs = documents(spark, texts).withColumn("ids", lit("clash"))
    decoded = pieces.decode(pieces.encode("text", piece_model)["ids"], piece_model)
    assert collect_by_doc_id(docs, decoded) == [text or "" for text in texts]
    assert collect_by_doc_id(docs.limit(0), decoded) == []


def test_decode_skips_null_arrays_and_null_ids(spark, piece_model):
    (token_id,) = piece_model.processor().encode("word")
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, token_id])], "doc_id int, ids array<int>"
    )
    assert collect_by_doc_id(df, pieces.decode("ids", piece_model)) == ["", "", "word"]


def test_prefix_counts_reject_model_with_normalisation_rules(spark, folding_model):
    with pytest.raises(ValueError):
        prefix_token_counts("text", folding_model)


def test_sample_corpus_digests(spark, small_dir, piece_model):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    processor, expected = piece_model.processor(), []
    for doc in read_table(spark, small_dir, "documents").collect():
        ids = processor.encode(doc.text)
        digests = sha256_hex(",".join(map(str, ids))), sha256_hex(processor.decode(ids))
        expected.append((doc.doc_id, len(ids), *digests, len(doc.text.encode())))
    assert sorted(queries.piece_round_trips(spark, small_dir).collect()) == sorted(
        expected
    )
