"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of the ``documents`` and ``labels`` tables used to train the two
classifiers. All stages except the last preserve the columns of ``docs``.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from starsouk.llm import language, line_dedup, packing, simhash, toxicity
from starsouk.llm.corpus import read_table, tokenizer_file
from starsouk.llm.queries import CONTEXT_TOKENS, PACKING_TOKENIZER
from starsouk.session import build_session
from starsouk.storage.scratch import scratch_path, staging

log = logging.getLogger("starsouk.llm.pipeline")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language, including null texts and texts with no letters."""
    model = language.train_language_model(read_table(spark, sf_dir, "documents"))
    return language.filter_by_language(docs, model)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.train_from_labels(corpus, labels))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and any documents this empties. Null and blank texts are kept.

    From this stage on, rows without an id are excluded and duplicate ids count once.
    """
    return line_dedup.drop_duplicate_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash group. Null and blank texts form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and position. Null text yields only the EOS id."""
    chunks = packing.chunk_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), CONTEXT_TOKENS
    )
    return packing.pack_pieces(chunks, CONTEXT_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", identify_language),
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with staging():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        log.info("%s wrote %d rows to %s", name, docs.count(), path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a folder of tables and write one row per padded sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder of documents and labels")
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    packed = run(build_session(), args.data)
    packing.assemble_sequences(packed, CONTEXT_TOKENS).write.parquet(args.output)


if __name__ == "__main__":
    main()
