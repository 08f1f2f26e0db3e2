"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from starsouk.llm import queries
from starsouk.llm.corpus import read_table
from starsouk.llm.line_dedup import (
    LineSimilarityConfig,
    drop_duplicate_lines,
    remove_duplicate_lines,
)
from starsouk.llm.minhash import band_keys, jaccard_matrix, jaccard_of_pairs
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    reference_component_roots,
)


def shingle_set(line: str) -> set[str]:
    return {line[pos : pos + 8] for pos in range(max(len(line) - 7, 1))}


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def reference_line_dedup(texts: dict[int, str | None]) -> dict[int, tuple]:
    first_seen = {}
    for doc_id, text in sorted(texts.items()):
        for line_no, line in enumerate((text or "").split("\n")):
            first_seen.setdefault(line.strip(" \t\r"), (doc_id, line_no))
    shingles = {
        line_key: shingle_set(line) for line, line_key in first_seen.items() if line
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if jaccard(shingles[a], shingles[b]) >= 0.8
    ]
    canonical_keys = set(reference_component_roots(shingles, similar_pairs).values())
    results = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        non_blank = [n for n, line in enumerate(lines) if line.strip(" \t\r")]
        duplicates = {n for n in non_blank if (doc_id, n) not in canonical_keys}
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in duplicates
        )
        results[doc_id] = (text and deduped_text, len(non_blank), len(duplicates))
    return results


def add_typos(line: str, rng: random.Random, num_edits: int) -> str:
    for pos in rng.sample(range(len(line)), num_edits):
        line = line[:pos] + rng.choice("XYZ字") + line[pos + 1 :]
    return line


def near_duplicate_texts() -> list[str | None]:
    """Build texts with line similarities above and below the threshold, plus a chain of small edits."""
    rng = random.Random(1)
    lines = [
        add_typos(random_text(n % 3, 25), rng, rng.randint(1, 3)) for n in range(330)
    ]
    edit_chain = [random_text(50, 30)]
    for _ in range(25):
        edit_chain.append(add_typos(edit_chain[-1], rng, 2))
    lines += edit_chain + ["  Read more \r", "Read more", "Ok.", "Ok", "", " "] * 20
    lines += [random_text(n, 12) for n in range(100, 160)]
    rng.shuffle(lines)
    long_near_duplicate = add_typos(EDGE_CASE_TEXTS[-1], rng, 500)
    return (
        EDGE_CASE_TEXTS
        + [long_near_duplicate]
        + ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    )


def test_exact_jaccard_matches_reference():
    rng = random.Random(2)
    lines = ["a", "ab", "x" * 50, "x" * 9, "字" * 7]
    lines += [
        add_typos(random_text(1, num_words), rng, 2)
        for num_words in (3, 20, 20, 2000, 2100)
    ]
    expected = np.array(
        [[jaccard(shingle_set(a), shingle_set(b)) for b in lines] for a in lines]
    )
    assert (
        jaccard_matrix(lines, np.array([0, 3, 6, 8]), 8) == expected[[0, 3, 6, 8]]
    ).all()
    assert (jaccard_of_pairs(lines[:-1], lines[1:], 8) == expected.diagonal(1)).all()


def test_lsh_bands_find_pairs_at_similarity_threshold(spark):
    originals = [random_text(n, 40)[:107] for n in range(2000)]
    config = LineSimilarityConfig()
    keys_col = band_keys("text", config.shingle_size, config.bands, config.band_rows)
    doc_keys = collect_by_doc_id(
        documents(spark, originals + [line[:87] for line in originals]), keys_col
    )
    shared_bands = np.array(
        [len({*a} & {*b}) for a, b in zip(doc_keys, doc_keys[2000:])]
    )
    assert (shared_bands > 0).mean() > 0.995
    assert shared_bands.mean() == pytest.approx(
        config.bands * 0.8**config.band_rows, rel=0.05
    )
    assert not any({*a} & {*b} for a, b in zip(doc_keys, doc_keys[1:2000]))


def test_dedup_matches_reference_with_skewed_buckets_and_small_tiles(
    spark, as_at_scale
):
    texts = near_duplicate_texts()
    # Use enough bands to avoid LSH false negatives, so the result must match the reference exactly.
    high_recall_config = LineSimilarityConfig(bands=24, band_rows=3)
    rows = remove_duplicate_lines(
        documents(spark, texts), high_recall_config, tile_size=8192
    ).collect()
    assert len(rows) == len(texts)
    assert {row.document.doc_id: row[1:] for row in rows} == reference_line_dedup(
        dict(enumerate(texts))
    )


def test_filter_preserves_schema_and_drops_emptied_documents(spark):
    line = random_text(1, 30)
    rows = [
        ("x", 5, f"{line}\nown", 0),
        ("x", 5, f"{line}\nown", 0),
        ("y", None, "no id", 0),
    ]
    rows += [
        (None, 6, f"new\n\n{line}!", 0),
        ("z", 7, f"{line}\n", 0),
        ("w", 8, None, 0),
    ]
    docs = spark.createDataFrame(
        rows, "document string, doc_id bigint, text string, n_chars bigint"
    )
    deduped = drop_duplicate_lines(docs)
    assert deduped.dtypes == docs.dtypes
    assert deduped.orderBy("doc_id").collect() == [
        ("x", 5, f"{line}\nown", len(line) + 4),
        (None, 6, "new\n", 4),
        ("w", 8, None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.deduplicated_lines(spark, small_dir).collect()
    assert {row.doc_id: row[1:] for row in rows} == reference_line_dedup(texts)
