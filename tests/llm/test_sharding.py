import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_query_plan,
    with_conflicting_columns,
)
from wagecurve.llm import queries
from wagecurve.llm.sharding import assign_shards, rendezvous_shard, write_shards


def assert_contiguous_slots(rows) -> None:
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shard_sizes_match_weights_and_resharding_moves_minimal_rows(spark):
    layouts = ([1, 2, 3], [1, 2, 3, 2], [1, 0, 3])
    rows = spark.range(30_000).select(
        *(rendezvous_shard(F.col("id"), layout) for layout in layouts)
    )
    rows = rows.toDF("before", "grown", "shrunk").collect()
    for i, weights in enumerate(layouts):
        sizes = Counter(row[i] for row in rows)
        fractions = [sizes[shard] / len(rows) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert all(row.grown in (row.before, 3) for row in rows)
    assert all(row.shrunk == row.before for row in rows if row.before != 1)


def test_assignment_is_independent_of_partitioning_and_integer_key_width(
    spark, configure
):
    baseline = assign_shards(spark.range(500), "id", [1, 1, 1]).collect()
    assert_contiguous_slots(baseline)
    configure({"spark.sql.shuffle.partitions": 37})
    assert_same_rows(
        assign_shards(spark.range(500).repartition(5), "id", [1, 1, 1]), baseline
    )
    int_key_df = assign_shards(spark.range(500).selectExpr("int(id)"), "id", [1, 1, 1])
    assert_same_rows(int_key_df.select("id", "shard"), [row[:2] for row in baseline])


def test_slot_numbering_spreads_skewed_key_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    skewed_df = spark.range(8000).withColumn("source", F.lit("hot"))
    sharded_df = assign_shards(skewed_df, "source", [1] * 4, distinguish_by=["id"])
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert_contiguous_slots(rows)
    assert len({row.shard for row in rows}) == 1
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_writes_in_slot_order_with_null_keys_duplicates_and_conflicting_columns(
    spark, tmp_path
):
    rows = [(key, text) for key in (None, 1, 1, 2) for text in EDGE_CASE_TEXTS]
    conflicting_columns = ("shard", "SLOT", "_slice", "_earlier", "count")
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), *conflicting_columns
    )
    sharded_df = assign_shards(documents, "doc_id", [1] * 3)
    assert_contiguous_slots(sharded_df.collect())
    assert_same_rows(
        sharded_df.select("doc_id", "text", "_slice"), [(*row, "mine") for row in rows]
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"].to_pylist()
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), "id", weights)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 20, []], ids=["odd", "empty"])
def test_document_shards_reports_sizes_and_checksums(spark, tmp_path, capsys, texts):
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.document_shards(spark, str(tmp_path))
    assert "Python" not in get_query_plan(result_df, capsys)
    payloads = [(text or "").encode() for text in texts]
    expected = [
        (i, len(payload) + 8, zlib.crc32(payload)) for i, payload in enumerate(payloads)
    ]
    assert_same_rows(result_df.select("doc_id", "size", "text_crc32"), expected)
    assert_contiguous_slots(result_df.collect())
    assert result_df.filter("grown_shard NOT IN (shard, 24)").isEmpty()


def test_document_shards_computes_sizes_and_checksums_after_sharding(
    spark, tmp_path, monkeypatch
):
    def assign_shards_and_append_suffix(*args):
        return assign_shards(*args).withColumn(
            "text", F.concat("text", F.lit(" sharded"))
        )

    monkeypatch.setattr(queries, "assign_shards", assign_shards_and_append_suffix)
    texts = ["one", "zwölf", ""]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.document_shards(spark, str(tmp_path))
    payloads = [f"{text} sharded".encode() for text in texts]
    expected = [
        (i, len(payload) + 8, zlib.crc32(payload)) for i, payload in enumerate(payloads)
    ]
    assert_same_rows(result_df.select("doc_id", "size", "text_crc32"), expected)
