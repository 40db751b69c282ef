import json
import random
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from wagecurve import Warehouse
from wagecurve.plans.upkeep import overwrite_by_key
from wagecurve.sources import parquet_table
from wagecurve.sources.tables import ConcurrentChangeError


def rows(spark, *values):
    return spark.createDataFrame(list(values), "key long, value string").coalesce(1)


def upsert(txn, updates_df, key: str) -> None:
    overwrite_by_key(txn, "t", updates_df, updates_df, [key], key)


def test_write_sequence_matches_in_memory_reference(spark, warehouse, monkeypatch):
    rng = random.Random(3)
    expected = []
    for step, action in enumerate(
        ["append", "upsert", "append", "delete", "upsert"] * 2
    ):
        batch = [(rng.choice([None, 1, 2, 3, 4, 5]), f"v{step}") for _ in range(4)]
        with warehouse.transaction() as txn:
            if action == "append":
                txn.append("t", rows(spark, *batch))
            elif action == "upsert":
                upsert(txn, rows(spark, *batch), "key")
            else:
                overwrite_by_key(
                    txn, "t", rows(spark, *batch), rows(spark), ["key"], "key"
                )
        overwritten_keys = (
            set() if action == "append" else {key for key, _ in batch} - {None}
        )
        expected = [row for row in expected if row[0] not in overwritten_keys]
        expected += [] if action == "delete" else batch
        assert_same_rows(warehouse.table("t"), expected)

    monkeypatch.setattr(parquet_table, "FEWEST_PARTITIONS", 1)
    with warehouse.transaction() as txn:
        txn.compact("t")
    assert len(warehouse.snapshot().folders()) == 1
    assert_same_rows(Warehouse(spark, warehouse.root).table("t"), expected)


def test_upserts_can_use_different_key_columns(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace("t", rows(spark, (1, "a"), (2, "b")))
        upsert(txn, rows(spark, (1, "c")), "key")
        upsert(txn, rows(spark, (3, "b")), "value")
    assert_same_rows(warehouse.table("t"), [(1, "c"), (3, "b")])


def test_failed_transaction_rolls_back_all_tables(spark, warehouse):
    warehouse.replace("first", rows(spark, (1, "old")))
    with pytest.raises(Exception, match="disk full"), warehouse.transaction() as txn:
        txn.replace("first", rows(spark, (1, "new")))
        assert_same_rows(txn.table("first"), [(1, "new")])
        assert_same_rows(warehouse.table("first"), [(1, "old")])
        txn.replace(
            "second", spark.range(1).select(F.raise_error("disk full").cast("long"))
        )
    assert warehouse.snapshot().names() == ["first"]
    assert_same_rows(warehouse.table("first"), [(1, "old")])


def test_reads_use_snapshot_isolation(spark, warehouse):
    snapshot_df = warehouse.replace("t", rows(spark, (1, "old")))
    warehouse.replace("t", spark.range(2))
    assert_same_rows(snapshot_df, [(1, "old")])
    assert warehouse.table("t").columns == ["id"]


def test_conflicting_commit_to_same_table_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentChangeError), warehouse.transaction() as stale_txn:
        stale_txn.replace("t", spark.range(5))
        warehouse.replace("t", spark.range(1))
    assert warehouse.table("t").count() == 1


def test_concurrent_writes_to_different_entries_succeed(warehouse):
    def increment_counter(name: str) -> None:
        for _ in range(10):
            with warehouse.transaction() as txn:
                txn.set_mark(name, txn.mark(name, 0) + 1)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(increment_counter, "abcd"))
    assert [warehouse.snapshot().mark(name) for name in "abcd"] == [10] * 4


def test_append_adds_columns_but_rejects_type_changes(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.create_if_absent("t", rows(spark).schema)
        txn.append("t", rows(spark, (1, "a")))
        txn.create_if_absent("t", spark.range(0).schema)
        txn.append("t", spark.sql("SELECT 'x' AS note, 2L AS key"))
        with pytest.raises(TypeError):
            txn.append("t", spark.sql("SELECT 'three' AS key"))
    assert_same_rows(warehouse.table("t"), [(1, "a", None), (2, None, "x")])


def test_append_resolves_column_names_like_spark(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append("t", rows(spark, (1, "a")))
        txn.append("t", spark.sql("SELECT 2L AS KEY, 'x' AS `a.b`"))
        with pytest.raises(TypeError):
            txn.append("t", spark.sql("SELECT 'three' AS KEY"))
    assert warehouse.table("t").columns == ["key", "value", "a.b"]
    assert_same_rows(warehouse.table("t"), [(1, "a", None), (2, None, "x")])


def test_partition_pruning_applies_across_multiple_writes(spark, warehouse, capsys):
    with warehouse.transaction() as txn:
        upsert(txn, rows(spark, *((key, "a") for key in range(50))), "key")
        txn.append("t", rows(spark, (7, "b"), (8, "b")))
    pruned_df = warehouse.snapshot().around("t", rows(spark, (7, None)), "key")
    pruned_df.explain("formatted")
    assert re.search(r"PartitionFilters: \[.*_partition", capsys.readouterr().out)
    assert pruned_df.count() < 25
    assert_same_rows(pruned_df.filter("key = 7"), [(7, "a"), (7, "b")])


def test_failed_write_raises_eagerly_and_leaves_table_unchanged(spark, warehouse):
    failing_df = spark.sql(
        "SELECT 1L AS key, string(raise_error('disk full')) AS value"
    )
    with warehouse.transaction() as txn:
        txn.replace("t", rows(spark, (1, "old")))
        with pytest.raises(Exception, match="disk full"):
            txn.replace("t", failing_df)
        with pytest.raises(Exception, match="disk full"):
            upsert(txn, failing_df, "key")
    assert_same_rows(warehouse.table("t"), [(1, "old")])


def test_reads_manifest_with_folders_grouped_by_partition(spark, warehouse, tmp_path):
    with warehouse.transaction() as txn:
        upsert(txn, rows(spark, (1, "a"), (2, "b")), "key")
    (manifest_path,) = tmp_path.glob("warehouse/_manifests/*.json")
    manifest = json.loads(manifest_path.read_text()) | {"version": 2}
    manifest["tables"]["t"]["folders"] = {
        path.split("/")[-1]: [path] for path in txn.folders()
    }
    manifest_path.with_name("0000000002.json").write_text(json.dumps(manifest))
    assert warehouse.snapshot().version == 2
    assert_same_rows(warehouse.table("t"), [(1, "a"), (2, "b")])


def test_rejects_path_as_table_name(spark, warehouse):
    with pytest.raises(ValueError):
        warehouse.replace("../elsewhere", spark.range(1))


def test_derived_table_becomes_stale_when_input_changes(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace("source", spark.range(1))
        txn.replace("derived", spark.range(1))
        txn.mark_current("derived", ["source"])
        txn.compact("source")
        assert txn.is_current("derived", ["source"])
        txn.append("source", spark.range(1))
        assert not txn.is_current("derived", ["source"])
