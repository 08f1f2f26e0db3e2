"""Pack documents into fixed-length training sequences with little padding.

Documents are tokenized and split into chunks no longer than the sequence length. Only the histogram
of chunk lengths is collected to the driver, where :mod:`starsouk.llm.pack_plan` turns it into
packing patterns. Each chunk's sequence and offset are then derived from its rank among chunks of
the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from starsouk.llm.corpus import deduplicate_by_id, repartition_if_small
from starsouk.llm.pack_plan import MAX_DEPTH, PackingPattern, plan_packing
from starsouk.llm.token_ids import ID_BYTES, packed_token_ids
from starsouk.operators.numbering import number_rows
from starsouk.storage.scratch import materialize

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "pieces",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    seq_length: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into chunks of ``seq_length`` tokens.

    Returns ``doc_id``, ``start`` (the chunk's token offset), ``length``, ``doc_tokens`` and ``ids``
    as little-endian unsigned 32-bit integers. A document's last chunk may be shorter, and null or
    empty text yields only the EOS token. Rows with a null id are dropped, documents are
    deduplicated by id, and other columns are ignored.
    """
    eos_bytes = lit(eos_id.to_bytes(ID_BYTES, "little"))
    tokenized = repartition_if_small(deduplicate_by_id(docs)).select(
        "doc_id",
        concat(packed_token_ids("text", tokenizer_path), eos_bytes).alias("ids"),
    )
    doc_tokens = expr(f"length(ids) div {ID_BYTES}")
    chunks = transform(
        sequence(lit(0), doc_tokens.cast("int") - 1, lit(seq_length)),
        lambda start: substring("ids", start * ID_BYTES + 1, seq_length * ID_BYTES),
    )
    return tokenized.select(
        "doc_id", doc_tokens.alias("doc_tokens"), posexplode(chunks)
    ).select(
        "doc_id",
        (col("pos").cast("long") * seq_length).alias("start"),
        expr(f"length(col) div {ID_BYTES}").alias("length"),
        "doc_tokens",
        col("col").alias("ids"),
    )


def _slot_rank_ranges(
    patterns: list[PackingPattern], histogram: dict[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` row per pattern slot, with its range of chunks ranked by length."""
    lengths = sorted(histogram)
    next_rank = Counter(
        dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=1)))
    )
    first_sequence = 0
    for repeats, slots in patterns:
        offset = 0
        for length, num_chunks in slots:
            first_rank = next_rank[length]
            next_rank[length] += repeats * num_chunks
            yield length, first_rank, next_rank[
                length
            ], num_chunks, first_sequence, offset
            offset += length * num_chunks
        first_sequence += repeats


def pack_pieces(
    chunks: DataFrame, seq_length: int = SEQUENCE_LENGTH, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    Chunks are keyed by ``doc_id`` and ``start``, which also break ties on ``length``, so the result
    does not depend on partitioning. Existing ``sequence_id`` and ``offset`` columns are replaced
    and all others are preserved. Empty input gives empty output. Raises ``ValueError`` if a length
    is null or outside ``1..seq_length``.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, seq_length), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {seq_length}"
        )

    slot_rows = _slot_rank_ranges(
        plan_packing(histogram, seq_length, max_depth), histogram
    )
    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    slot_table = pa.Table.from_pylist(
        [dict(zip(_SLOT_COLUMNS, slot)) for slot in slot_rows], schema
    )
    # Planning adds a few patterns per distinct length, so this table does not grow with the data.
    slots = broadcast(chunks.sparkSession.createDataFrame(slot_table))

    sort_columns = ["length", "doc_id", "start"]
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    assignments = (
        number_rows(chunks.select(*sort_columns), sort_columns, "rank")
        .join(slots, join_condition)
        .selectExpr(
            "doc_id",
            "start",
            "first_sequence + (rank - first_rank) div pieces AS sequence_id",
            "first_offset + (rank - first_rank) % pieces * length AS offset",
        )
    )
    return chunks.join(assignments, ["doc_id", "start"])


def assemble_sequences(
    packed: DataFrame, seq_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with ``ids`` padded to ``seq_length``.

    ``doc_ids`` and ``lengths`` list the chunks in order, for building an attention mask. A
    sequence has at most ``seq_length`` chunks, which bounds the size of each group.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, seq_length * ID_BYTES, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
