"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

import corpus_pipeline
from starsouk.llm.corpus import read_table
from starsouk.storage.scratch import materialize


def test_each_stage_drops_expected_documents(spark, medium_dir):
    corpus = read_table(spark, medium_dir, "documents")
    labelled = corpus.join(read_table(spark, medium_dir, "labels"), "doc_id")
    high_quality = labelled.filter(
        "quality = 1 AND lang = 'en' AND n_chars > 3000"
    ).orderBy("doc_id")
    clean, toxic = (
        [row.text for row in high_quality.filter(col("toxic") == label).take(5)]
        for label in (0, 1)
    )
    words = clean[1].split()
    texts = {
        1: clean[0],
        2: " ".join(words),
        3: None,
        4: "12 34 56",
        5: "漢字かな 한글",
        6: toxic[0],
        7: clean[0],
        8: f"{clean[2]}\n{' '.join(words[1:])}",
        9: "\n".join(
            " ".join(words[start : start + 50]) for start in range(0, len(words), 50)
        ),
        10: " ".join(clean[3].split() * 60),
        None: clean[4],
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs = spark.createDataFrame(rows + rows[:1], corpus.schema)
    colliding_columns = (
        "score",
        "fit",
        "line",
        "lines",
        "kept",
        "row",
        "component_id",
        "ids",
        "start",
    )
    docs = docs.withColumns(dict.fromkeys(colliding_columns, lit("clash")))

    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, medium_dir))
        assert result.dtypes == docs.dtypes
        docs = result
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 6, 7, 8, 9, 10],
        [0, 1, 1, 2, 7, 8, 9, 10],
        [1, 2, 8, 9, 10],
        [1, 2, 8, 10],
    ]
    deduped_doc = docs.filter("doc_id = 8").first()
    assert deduped_doc.n_chars == len(deduped_doc.text) <= len(clean[2])

    chunks = corpus_pipeline.pack_sequences(spark, docs, medium_dir)
    fully_packed = chunks.groupBy("doc_id").agg(F.sum("length") == F.max("doc_tokens"))
    assert dict(fully_packed.collect()) == dict.fromkeys([1, 2, 8, 10], True)


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/sequences"])
    sequences = spark.read.parquet(f"{tmp_path}/sequences")
    assert sequences.isEmpty() and "ids" in sequences.columns
