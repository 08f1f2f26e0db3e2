"""Tests for SimHash and Hamming ball hashing against bitwise and all-pairs references."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from starsouk.llm import queries
from starsouk.llm.corpus import read_table
from starsouk.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_component_roots,
)


def plain_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[pos : pos + 4] for pos in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_groups(fingerprints: dict[int, int], radius: int = 4) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= radius
    ]
    return reference_component_roots(fingerprints, edges)


def test_near_duplicate_groups_match_reference(spark, as_at_scale):
    words = random_text(3, 250).split()
    edited_texts = [
        " ".join(words[:n] + ["edit"] + words[n + 1 :]) for n in range(0, 250, 5)
    ]
    texts = (
        EDGE_CASE_TEXTS
        + edited_texts
        + [random_text(4, 30).upper(), random_text(4, 30)] * 60
    )
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    rows = find_near_duplicates(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == reference_groups(
        fingerprints
    )


@pytest.mark.parametrize(
    "radius, cell_variants", [(4, 10**6), (4, 20_000), (3, 10**6), (1, 0)]
)
def test_connected_components_match_reference(spark, radius, cell_variants):
    rng = random.Random(radius)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(60)]
    values = {
        *centres,
        *(flip_random_bits(centre, n % 6 + 1) for n, centre in enumerate(centres)),
    }
    values |= {flip_random_bits(centres[0], rng.randint(1, 5)) for _ in range(200)}
    values = [value - 2**63 for value in values]
    df = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    edges = link_fingerprints(df, radius, cell_variants).collect()
    assert reference_component_roots(values, edges) == reference_groups(
        dict(zip(values, values)), radius
    )


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [
        (None, "a b", 1),
        (4, "a b", 2),
        (4, "a b", 2),
        (9, "A  B", 3),
        (None, "alone", 4),
    ]
    rows += [(7, None, 5), (8, " ", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int")
    actual = (
        find_near_duplicates(docs).select("doc_id", "component_id").fillna(-1).collect()
    )
    assert sorted(actual) == [(-1, -1), (-1, 4), (4, 4), (4, 4), (7, 7), (8, 7), (9, 4)]
    assert sorted(drop_near_duplicates(docs).collect()) == [(4, "a b", 2), (7, None, 5)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").collect()
    fingerprints = {doc.doc_id: plain_simhash(doc.text) for doc in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_groups(fingerprints).items()
    ]
    assert sorted(queries.simhash_groups(spark, small_dir).collect()) == sorted(
        expected
    )
