"""Corpus-wide removal of exact and near-duplicate lines.

1. Exact duplicates are merged, so later steps process repeated boilerplate only once.
2. MinHash LSH over character shingles assigns similar lines to shared *buckets*.
3. Each line is compared, by exact Jaccard similarity, with the *pivot* (most frequent line) of each
   of its buckets. This links most near duplicates with only a few comparisons per line.
4. If a bucket still spans several components, its *outsiders* (lines outside its largest component)
   are compared with all its lines, in tiles of bounded size, so no link within a bucket is missed.
5. Union-find builds connected components from the links, and the first line of each, in corpus
   order, is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starsouk.llm.batches import (
    BATCH_BYTES,
    slice_by_weight,
    run_ranges,
    rebatch_by_key,
)
from starsouk.llm.corpus import deduplicate_by_id, repartition_if_small
from starsouk.llm.minhash import band_keys, jaccard_matrix, jaccard_of_pairs
from starsouk.llm.union_find import POINTER_SCHEMA, find_roots, merge_sets
from starsouk.operators.frames import evaluate_once
from starsouk.operators.joins import broadcast_if_small
from starsouk.operators.skew import (
    broadcast_or_salted_join,
    salted_join,
    with_group_totals,
)
from starsouk.storage.scratch import materialize

TILE_CHARACTERS = 2**17

# Minimum size a line counts for in a tile, which also bounds the number of lines per tile.
_MIN_LINE_WEIGHT = 256
_LINES_PER_READ = 5000
_TRIM_CHARS = " \t\r"


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold for duplicate lines and LSH parameters for candidate generation.

    With the defaults, a pair shares a bucket with probability 99.8% at exactly the threshold, and
    99.99% at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_size: int = 8
    bands: int = 16
    band_rows: int = 5


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _trim_line(line: Column) -> Column:
    # Trimming scans the whole line, so only apply it to the few lines that need it.
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _TRIM_CHARS)
    )
    return when(needs_trim, btrim(line, lit(_TRIM_CHARS))).otherwise(line)


def _distinct_lines(docs: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return each distinct ``line`` with ``id``, ``first`` occurrence, ``copies`` and ``buckets``."""
    exploded = repartition_if_small(docs).select(
        "doc_id", posexplode(_split_lines("text")).alias("line_no", "line")
    )
    distinct = (
        exploded.withColumn("line", _trim_line(col("line")))
        .filter("line != ''")
        .groupBy("line")
        .agg(
            F.min(struct("doc_id", "line_no")).alias("first"),
            count("*").alias("copies"),
        )
    )
    buckets = band_keys("line", config.shingle_size, config.bands, config.band_rows)
    # The generated ids are nondeterministic, so materialize them to keep them stable.
    return materialize(
        distinct.withColumn("buckets", buckets).withColumn(
            "id", monotonically_increasing_id()
        )
    )


def _shared_buckets(lines: DataFrame) -> DataFrame:
    """Return ``(bucket, id, size, pivot)`` for buckets with more than one line.

    The pivot is the id of the bucket's most frequent line.
    """
    entries = lines.select(explode("buckets").alias("bucket"), "id", "copies")
    aggregations = {"size": count("*"), "pivot": max_by("id", "copies")}
    with_totals = with_group_totals(entries, "bucket", aggregations, row_id="id")
    return materialize(with_totals.filter("size > 1").drop("copies"))


def _links_to_pivots(
    members: DataFrame, texts: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.add(
                pc.binary_length(batch["line"]), pc.binary_length(batch["pivot_line"])
            )
            for start, end in slice_by_weight(sizes.to_numpy(), BATCH_BYTES):
                chunk = batch[start:end]
                lines = chunk["line"].to_pylist()
                pivot_lines = chunk["pivot_line"].to_pylist()
                similarities = jaccard_of_pairs(lines, pivot_lines, config.shingle_size)
                yield chunk.select(["id", "pivot"]).filter(
                    similarities >= config.threshold
                )

    pairs = materialize(members.filter("id != pivot").select("id", "pivot").distinct())
    with_pivot = salted_join(
        pairs, texts.toDF("pivot", "pivot_line"), "pivot", row_id="id", how="inner"
    )
    return with_pivot.join(texts, "id").mapInArrow(
        verify_pairs, "id bigint, pivot bigint"
    )


def _build_tiles(
    members: DataFrame, roots: DataFrame, texts: DataFrame, tile_size: int
) -> DataFrame:
    """Tile multi-component buckets so each outsider is compared with every other line in its bucket.

    A bucket's outsiders are hashed into blocks, and its remaining lines into subsequent blocks. A
    tile pairs an outsider block with any later block. Nearly all buckets fit in a single tile.
    """
    with_roots = texts.join(
        broadcast_if_small(roots.toDF("id", "root")), "id", "left"
    ).select(
        "id",
        coalesce("root", "id").alias("root"),
        expr(
            f"least(greatest(length(line), {_MIN_LINE_WEIGHT}), {tile_size}) AS weight"
        ),
    )
    entries = materialize(members.filter("size > 2").join(with_roots, "id"))
    component_weights = entries.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight")
    )
    unresolved_buckets = materialize(
        component_weights.groupBy("bucket")
        .agg(
            F.max(struct("weight", "root")).alias("main"),
            F.sum("weight").alias("weight"),
        )
        .filter("weight > main.weight")
        .selectExpr(
            "bucket",
            "main.root AS main_root",
            f"ceil((weight - main.weight) / {tile_size}) AS outer_blocks",
            f"ceil(main.weight / {tile_size}) AS main_blocks",
        )
    )
    is_outsider = expr("root != main_root")
    outer_blocks = col("outer_blocks")
    main_blocks = col("main_blocks")
    id_hash = xxhash64("id")
    block = when(is_outsider, pmod(id_hash, outer_blocks)).otherwise(
        outer_blocks + pmod(id_hash, main_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_outsider, outer_blocks + main_blocks).otherwise(outer_blocks) - 1,
    )
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    return (
        broadcast_or_salted_join(
            entries, unresolved_buckets, "bucket", row_id="id", how="inner"
        )
        .join(texts, "id")
        .select("*", block.alias("block"), explode(partner_blocks).alias("partner"))
        .filter("partner != block")
        .select(tile.alias("tile"), "root", is_outsider.alias("outsider"), "line")
    )


def _links_in_tiles(tiles: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    def verify_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile", _LINES_PER_READ):
            lines = table["line"].to_pylist()
            roots = table["root"].to_numpy()
            is_outsider = table["outsider"].to_numpy()
            links = []
            for start, end in run_ranges(table["tile"].to_numpy()):
                outsider_indices = np.flatnonzero(is_outsider[start:end])
                similarities = jaccard_matrix(
                    lines[start:end], outsider_indices, config.shingle_size
                )
                left, right = np.nonzero(similarities >= config.threshold)
                links.append(
                    merge_sets(
                        roots[start + outsider_indices[left]], roots[start + right]
                    )
                )
            yield pa.record_batch(list(merge_sets(*np.hstack(links))), ["node", "root"])

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_tiles, POINTER_SCHEMA)
    )


def _find_components(
    lines: DataFrame, config: LineSimilarityConfig, tile_size: int
) -> DataFrame:
    """Return ``(id, root)`` for every line linked to another, including the roots themselves."""
    members = _shared_buckets(lines)
    candidates = broadcast_if_small(materialize(members.select("id").distinct()))
    texts = materialize(lines.join(candidates, "id", "left_semi").select("id", "line"))
    roots = find_roots(_links_to_pivots(members, texts, config))
    tile_links = _links_in_tiles(_build_tiles(members, roots, texts, tile_size), config)
    roots = find_roots(roots.union(tile_links)).toDF("id", "root")
    return materialize(roots.union(roots.select("root", "root").distinct()))


def surviving_lines(
    docs: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    tile_size: int = TILE_CHARACTERS,
) -> DataFrame:
    """Return ``(doc_id, line_no)`` for the first line of each connected component.

    Line numbers are zero-based. Document ids must be unique.
    """
    lines = _distinct_lines(docs, config)
    components = broadcast_if_small(_find_components(lines, config, tile_size))
    singletons = lines.join(components, "id", "left_anti").select("first")
    representatives = (
        lines.join(components, "id").groupBy("root").agg(F.min("first").alias("first"))
    )
    return singletons.union(representatives.select("first")).select("first.*")


def remove_duplicate_lines(
    docs: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    tile_size: int = TILE_CHARACTERS,
) -> DataFrame:
    """Return each input row as ``document``, with its deduplicated ``text`` and line counts.

    Lines are split on line feeds and trimmed for comparison. Among directly or transitively linked
    lines, the first by ``doc_id`` and line number is kept verbatim. Blank lines are preserved and
    are not counted in ``n_lines`` or ``n_removed``.

    Null and blank texts are unchanged, and lines are never truncated. Rows with a null id are
    dropped and the rest are deduplicated by id. Empty input gives empty output.
    """
    docs = deduplicate_by_id(docs)
    # Each collected list is bounded by the line count of a single document.
    retained_lines = (
        surviving_lines(docs, config, tile_size)
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias("kept"))
    )
    joined = docs.select("doc_id", struct("*").alias("document")).join(
        broadcast_if_small(materialize(retained_lines)), "doc_id", "left"
    )
    blank_line_nos = transform(
        "lines", lambda line, line_no: when(_trim_line(line) == "", line_no)
    )
    with_lines = evaluate_once(
        evaluate_once(joined, lines=_split_lines("document.text")),
        blank=array_compact(blank_line_nos),
    )
    output_line_nos = sort_array(concat("blank", coalesce("kept", array())))
    n_lines = coalesce(array_size("lines") - array_size("blank"), lit(0))
    return with_lines.select(
        "document",
        array_join(transform(output_line_nos, lambda n: get("lines", n)), "\n").alias(
            "text"
        ),
        n_lines.alias("n_lines"),
        (n_lines - coalesce(array_size("kept"), lit(0))).alias("n_removed"),
    )


def drop_duplicate_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Apply :func:`remove_duplicate_lines` and return the documents with their original columns.

    Documents that lose all their lines are dropped. ``n_chars`` is recomputed if present.
    """
    cleaned = remove_duplicate_lines(docs, config).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", length("text").cast("long"))
    return cleaned.select(document.alias("document")).select("document.*")
