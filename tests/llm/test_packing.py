"""Tests for tokenization, least-squares packing plans and sequence packing."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, normalizers

from starsouk.llm import pack_plan, queries
from starsouk.llm.corpus import read_table, tokenizer_file
from starsouk.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from starsouk.llm.token_ids import packed_token_ids
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text


def reference_token_ids(
    path: str, texts: list[str | None], end: tuple[int, ...] = ()
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(path)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, *end], "<u4").tobytes() for encoding in encodings]


def sequence_lengths(chunks: list, max_seq_len: int) -> list[int]:
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    seq_lengths = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        *expected_offsets, seq_len = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and seq_len <= max_seq_len
        seq_lengths.append(seq_len)
    return seq_lengths


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(spark, name):
    rng = random.Random(1)
    fragments = [*"ab Z  .,!?;:\n\t'sé×ßÿµ1́  字", "<|endoftext|>", "'ll"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=30)) for _ in range(2000)
    ]
    path = tokenizer_file(name)
    actual = collect_by_doc_id(documents(spark, texts), packed_token_ids("text", path))
    assert actual == reference_token_ids(path, texts)


def test_context_dependent_tokenizer_falls_back_to_full_text(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(path := str(tmp_path / "stripping.json"))
    actual = collect_by_doc_id(
        documents(spark, EDGE_CASE_TEXTS), packed_token_ids("text", path)
    )
    assert actual == reference_token_ids(path, EDGE_CASE_TEXTS)


def test_integer_partitions_match_brute_force():
    candidates = (
        c for n in (1, 2, 3) for c in combinations_with_replacement(range(20, 0, -1), n)
    )
    assert sorted(pack_plan.integer_partitions(20, 3, 20)) == sorted(
        c for c in candidates if sum(c) == 20
    )


@pytest.mark.parametrize("seed", range(5))
def test_nnls_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((30, 80))
    target = rng.random(30) * 10
    solution = pack_plan.non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (solution >= 0).all() and (gradient < 1e-6).all()
    assert np.abs(gradient[solution > 0]).max() < 1e-6


def test_nnls_outperforms_greedy_packing():
    # Greedy longest-first packing pairs 4 + 4, leaving 20% padding; 4 + 3 + 3 needs none.
    plan = pack_plan.plan_packing({4: 10**12, 3: 2 * 10**12}, 10)
    assert plan == [(10**12, ((4, 1), (3, 2)))]


@settings(deadline=None, max_examples=150)
@given(st.data(), st.integers(1, 300), st.integers(1, 40))
def test_plan_covers_length_histogram_exactly(data, max_seq_len, num_classes):
    counts = st.integers(1, 9) | st.integers(1, 10**10)
    histogram = data.draw(st.dictionaries(st.integers(1, max_seq_len), counts))
    planned_counts = Counter()
    for pattern in pack_plan.plan_packing(histogram, max_seq_len, classes=num_classes):
        assert pattern.repeats > 0 and 0 < pattern.tokens <= max_seq_len
        for length, num_chunks in pattern.slots:
            planned_counts[length] += num_chunks * pattern.repeats
    assert planned_counts == histogram


def test_packed_sequences_preserve_all_document_tokens(spark, as_at_scale):
    texts = (
        EDGE_CASE_TEXTS
        + [random_text(n, n % 40) for n in range(150)]
        + [random_text(7, 9)] * 90
    )
    path = tokenizer_file(queries.PACKING_TOKENIZER)
    max_seq_len = 128
    docs = documents(spark, texts)
    null_id_docs = spark.createDataFrame([(None, "no id")], docs.schema)
    docs = docs.union(docs.limit(3)).union(null_id_docs).withColumn("ids", lit("clash"))
    packed = pack_pieces(
        chunk_documents(docs, path, max_seq_len).withColumn("offset", lit(9)),
        max_seq_len,
    )
    chunks = sorted(packed.collect())
    seq_lengths = sequence_lengths(chunks, max_seq_len)
    assert sum(seq_lengths) > 0.99 * max_seq_len * len(seq_lengths)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, max_seq_len).collect()
    }
    assert {len(row.ids) for row in sequences.values()} == {4 * max_seq_len}
    reconstructed = defaultdict(bytes)
    for chunk in chunks:
        ids = sequences[chunk.sequence_id].ids
        reconstructed[chunk.doc_id] += ids[4 * chunk.offset :][: 4 * chunk.length]
    assert list(reconstructed.values()) == reference_token_ids(path, texts, end=(2,))


def test_empty_input_returns_no_chunks(spark):
    chunks = chunk_documents(
        documents(spark, []), tokenizer_file(queries.PACKING_TOKENIZER)
    )
    assert pack_pieces(chunks).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id int, start int, length int"
            ),
            10,
        )


def test_sample_corpus_is_packed_with_little_padding(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").collect()
    encoded = reference_token_ids(
        tokenizer_file(queries.PACKING_TOKENIZER), [d.text for d in docs], (2,)
    )
    ids_by_doc = dict(zip((doc.doc_id for doc in docs), encoded))
    chunks = queries.packed_pieces(spark, medium_dir).collect()
    for chunk in chunks:
        assert 4 * chunk.doc_tokens == len(ids_by_doc[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][4 * chunk.start :][: 4 * chunk.length]
        )
    seq_lengths = sequence_lengths(chunks, 4096)
    assert 4 * sum(seq_lengths) == sum(map(len, encoded))
    assert sum(seq_lengths) > 0.99 * 4096 * len(seq_lengths)
