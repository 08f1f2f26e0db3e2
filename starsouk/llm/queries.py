"""Run the corpus operators with production settings over full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    try_element_at,
    when,
)

from starsouk.llm import packing, pieces, toxicity
from starsouk.llm.corpus import read_table, repartition_if_small, tokenizer_file
from starsouk.llm.language import train_language_model
from starsouk.llm.line_dedup import remove_duplicate_lines
from starsouk.llm.neighbours import nearest_neighbours
from starsouk.llm.piece_model import PieceModel
from starsouk.llm.simhash import find_near_duplicates
from starsouk.llm.token_counts import (
    longest_prefix_within,
    prefix_token_counts,
    total_tokens,
)

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.chunk_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), CONTEXT_TOKENS
    )
    checksummed = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(checksummed, CONTEXT_TOKENS)


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, hashes of its ids and decoded text, and last span end."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    round_trips = docs.select("doc_id", pieces.round_trip("text", model).alias("trip"))
    return round_trips.select(
        "doc_id",
        array_size("trip.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        coalesce(try_element_at("trip.ends", lit(-1)), lit(0)).alias("spanned_bytes"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    cleaned = remove_duplicate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("document.doc_id", "text", "n_lines", "n_removed")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest to each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one of five folds held out, then score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, 5)
    model = toxicity.train_from_labels(docs.filter(~held_out), labels.filter(~held_out))
    return (
        repartition_if_small(docs)
        .select(
            "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
        )
        .withColumn("predicted", (col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles with one of four folds held out, then classify every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = train_language_model(docs.filter(~held_out))
    return (
        repartition_if_small(docs)
        .select(
            "doc_id", held_out.alias("held_out"), model.predict("text").alias("found")
        )
        .selectExpr(
            "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.fit"
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit in 4,096 tokens."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    doc_counts = repartition_if_small(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        prefix_token_counts("text", model).alias("counts"),
    )
    over_limit = total_tokens("counts") > CONTEXT_TOKENS
    truncated_length = when(over_limit, longest_prefix_within("counts", CONTEXT_TOKENS))
    return doc_counts.select(
        "doc_id",
        "n_bytes",
        total_tokens("counts").cast("long").alias("n_tokens"),
        over_limit.alias("over_limit"),
        truncated_length.otherwise(array_size("counts") - 1)
        .cast("long")
        .alias("fitting_chars"),
    )
