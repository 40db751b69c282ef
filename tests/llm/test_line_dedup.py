import pytest

from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    query_documents,
    with_conflicting_columns,
)
from wagecurve.llm import queries, queries_sql
from wagecurve.llm.line_dedup import drop_shared_lines

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_keeps_shared_lines_only_in_document_with_smallest_id(spark):
    rows = [
        (5, "first own line\n  A Shared Line\r\ntoo short\nÉCOLE ÉCOLE\n"),
        (3, "a shared line\na shared line\ntoo short\nécole école"),
        (7, "a shared line"),
        (7, "a shared line"),
        (7, "only under seven\na shared line\nonly under seven"),
        (None, "a shared line\nfirst own line"),
        (8, None),
    ]
    conflicting_columns = (
        "n_lines",
        "line",
        "at",
        "id",
        "_dropped",
        "_id_hash",
        "_join_key",
    )
    actual = drop_shared_lines(
        with_conflicting_columns(create_documents_df(spark, rows), *conflicting_columns)
    )
    expected = [
        (5, "first own line\ntoo short\nÉCOLE ÉCOLE\n", 5, 1),
        (3, rows[1][1], 4, 0),
        (7, "", 1, 1),
        (7, "", 1, 1),
        (7, "only under seven\nonly under seven", 3, 1),
        (None, "first own line", 2, 1),
        (8, "", 1, 0),
    ]
    assert_same_rows(actual.select(*RESULT_COLUMNS), expected)
    assert set(actual.select(*conflicting_columns[1:]).collect()) == {("mine",) * 6}


def test_threshold_counts_documents_not_lines(spark):
    rows = [(1, "in two\nin two\nin three"), (2, "in two\nin three"), (3, "in three")]
    actual = drop_shared_lines(
        create_documents_df(spark, rows), min_documents=3, min_length=1
    )
    assert_same_rows(actual.select("text"), [(rows[0][1],), ("in two",), ("",)])


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(spark, sample, tmp_path, corpus):
    long_texts = [
        "\n".join(f"line number {i * step}" for i in range(30_000)) for step in (1, 2)
    ]
    rows = enumerate(EDGE_CASE_TEXTS * 2 + long_texts if corpus == "odd" else [])
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    data_dir = sample if corpus == "sample" else str(tmp_path)
    expected = query_documents(data_dir, queries_sql.DEDUPLICATED_LINES)
    assert_same_table(queries.deduplicated_lines(spark, data_dir).toArrow(), expected)
