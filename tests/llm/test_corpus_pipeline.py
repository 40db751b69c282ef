"""Tests for the corpus pipeline. The email address in the test data is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from wagecurve.llm.packing import ID_TYPE
from wagecurve.sources.scratch import materialize

LABELS_SCHEMA = "doc_id long, quality int"


def test_every_stage_takes_effect(spark, tmp_path, plain_tokenizer):
    rng = random.Random(21)
    clean = {doc_id: generate_random_text(rng, 120) for doc_id in range(20)}
    low_quality = {
        doc_id: generate_random_text(rng, 120).replace(" ", "### ")
        for doc_id in range(20, 40)
    }
    unique_text = generate_random_text(rng, 3000)
    injected = {
        40: clean[0],
        41: clean[1] + " again",
        42: f"{clean[2]}\n{unique_text} jo@mail.example.com end",
        None: generate_random_text(rng, 60),
    }
    rows = [
        *(clean | low_quality | injected).items(),
        (3, clean[3]),
        *enumerate(EDGE_CASE_TEXTS, start=50),
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(40)]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "row", "n_dropped", "spans", "ids"
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    input_dtypes, retained_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
        assert docs.filter("n_chars != length(text) OR kept != 'mine'").isEmpty()
        retained_ids.append({row.doc_id for row in docs.collect()} - clean.keys())
    assert retained_ids == [{40, 41, 42, None}, {41, 42, None}, {42, None}, {42, None}]

    ids_by_doc = {}
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        .sort("start")
        .collect()
    ):
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, ID_TYPE).tolist()
        )
    texts = {
        doc_id: plain_tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == clean | {42: f"{unique_text} [EMAIL] end", None: injected[None]}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:-1])
def test_intermediate_stages_preserve_edge_case_rows(spark, name, stage):
    rows = [(None, None), (None, "no id"), *enumerate(EDGE_CASE_TEXTS)]
    docs = create_documents_df(spark, [*rows, rows[-1]]).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    expected = rows if name == "ngram_jaccard_join" else [*rows, rows[-1]]
    assert_same_rows(stage(spark, docs, ""), [(*row, None) for row in expected])


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
