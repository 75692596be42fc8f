"""End-to-end tests that the packed sequences reflect every pipeline stage.

The toxic terms, junk text and email address are synthetic test data.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_contiguous, encode_document
from tillsight.runtime import materialize_parquet

CLEAN = {n: generate_text(n, 120) for n in range(1000, 1200)}
TOXIC = {n: f"zork {generate_text(n, 120)} grelx" for n in range(2000, 2060)}
JUNK = {n: generate_text(n, 120).replace(" ", "### ") for n in range(3000, 3030)}
DUPLICATES = {4000: CLEAN[1000], 4001: CLEAN[1001] + " and more"}
PERSONAL = {
    5000: f"{generate_text(5000, 60)} kim@example.com {generate_text(5001, 60)}"
}


def write_corpus(spark, data_dir, rows, labels):
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts_by_id = CLEAN | TOXIC | JUNK | DUPLICATES | PERSONAL
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in texts_by_id if n % 2]
    labels += [(0, None, None), (None, 1, 1)]
    docs = write_corpus(
        spark, tmp_path, [*texts_by_id.items(), *EDGE_CASE_ROWS], labels
    )
    input_dtypes, dropped_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_parquet(stage(spark, docs, str(tmp_path)), name)
        assert output_df.dtypes == input_dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        docs, dropped_ids[name] = output_df, {
            row.doc_id for row in dropped_df.collect()
        }
    assert dropped_ids == {
        "toxicity": set(TOXIC),
        "quality": {*JUNK, *range(len(EDGE_CASE_TEXTS) - 1), None},
        "near_duplicates": {*DUPLICATES, 100},
        "personal_data": set(),
    }
    assert docs.filter(F.col("n_chars") != F.length("text")).isEmpty()

    pieces = (
        corpus_pipeline.packing(spark, docs, str(tmp_path)).orderBy("start").collect()
    )
    assert_contiguous(pieces, 2048)
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(
        tokens_by_doc[doc_id] == encode_document(text) for doc_id, text in CLEAN.items()
    )
    assert tokens_by_doc[5000] == encode_document(
        PERSONAL[5000].replace("kim@example.com", "[EMAIL]")
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
