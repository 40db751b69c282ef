"""Test that jobs shuffle only the rows a change can affect and keep task sizes small."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from wagecurve import session
from wagecurve.functions.csv_text import count_fields, split_fields
from wagecurve.operators import changes, history, legacy_triggers, maintenance
from wagecurve.operators.joins import split_by_bloom_filter
from wagecurve.plans import loading, trends, upkeep
from wagecurve.queries import audits
from wagecurve.schema import LEVEL_CHANGES_SCHEMA, SALARY_CHANGES_SCHEMA
from wagecurve.sources import parquet_table

NUM_RECORDS = 2000
SMALL_ROW_LIMIT = 100


@pytest.fixture
def tables(spark):
    ids = spark.range(NUM_RECORDS, numPartitions=2)
    cohort_exprs = [
        "string(id % 10) AS job_title",
        "2024L AS work_year",
        "'US' AS company_location",
    ]
    salaries = ids.selectExpr("id", *cohort_exprs, "id AS salary_in_usd")
    return salaries, ids.selectExpr("id", "'EN' AS level")


@pytest.fixture
def feeds(spark):
    """Return change feeds that delete salary record 7 and update record 8 from level EN to SE."""
    salary_delete = {"seq": 1, "batch_no": 1, "op": "delete", "old_id": 7}
    salary_delete["old_row"] = {
        "job_title": "7",
        "work_year": 2024,
        "company_location": "US",
    }
    level_update = {"seq": 2, "batch_no": 1, "op": "update", "old_id": 8, "new_id": 8}
    level_update |= {"old_level": "EN", "new_level": "SE"}
    return [
        spark.createDataFrame([change], schema).coalesce(1)
        for change, schema in (
            (salary_delete, SALARY_CHANGES_SCHEMA),
            (level_update, LEVEL_CHANGES_SCHEMA),
        )
    ]


@pytest.fixture
def rows_given(monkeypatch):
    """Return a helper that spies on a function and captures each DataFrame passed first to it."""

    def spy_on(module, name: str) -> list:
        captured_dfs = []
        original_func = getattr(module, name)

        def wrapper(df, *args):
            captured_dfs.append(df)
            return original_func(df, *args)

        monkeypatch.setattr(module, name, wrapper)
        return captured_dfs

    return spy_on


@pytest.mark.parametrize("keys", [["id"], ["id", "job_title"]])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(tables, keys):
    df = tables[0].selectExpr("nullif(id div 2, 0) AS id", "job_title")
    keys_df = df.filter("id % 100 = 1").withColumn("id", F.col("id").cast("int"))
    candidates, unmatched = (
        part.collect() for part in split_by_bloom_filter(df, keys_df, keys)
    )
    assert_same_rows(df, candidates + unmatched)
    assert (
        set(keys_df.collect()) <= set(candidates) and len(candidates) < SMALL_ROW_LIMIT
    )


def test_apply_events_joins_only_candidate_rows(tables, feeds, rows_given):
    join_inputs = rows_given(changes, "delete_by_key")
    assert (
        changes.apply_events(tables[0], changes.to_salary_events(feeds[0])).count()
        == NUM_RECORDS - 1
    )
    assert max(df.count() for df in join_inputs) < SMALL_ROW_LIMIT


def test_temporary_settings_are_restored_when_contexts_exit_out_of_order(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(config_key, None)
    contexts = [
        session.temporary_settings(spark, {config_key: size}) for size in ("1m", "2m")
    ]
    for context in contexts:
        context.__enter__()
    for context, expected in zip(contexts, ("2m", original_value)):
        context.__exit__(None, None, None)
        assert spark.conf.get(config_key, None) == expected


def test_trigger_replay_does_not_materialize_unchanged_ids(tables, feeds, rows_given):
    materialized_dfs = rows_given(legacy_triggers, "materialize")
    means = legacy_triggers.replay_triggers(*tables, *feeds).filter("job_title = '7'")
    assert_same_rows(means, [("7", 2024, "US", "EN", 1007.0, "salary_delete", 1)])
    assert max(df.count() for df in materialized_dfs) < SMALL_ROW_LIMIT


@pytest.mark.parametrize(("open_files", "first_joined"), [(64, 1), (2, NUM_RECORDS)])
def test_overwrite_by_key_copies_unaffected_rows_without_a_join(
    warehouse, tables, rows_given, monkeypatch, open_files, first_joined
):
    monkeypatch.setattr(parquet_table, "MOST_OPEN_FILES", open_files)
    join_inputs = rows_given(upkeep, "delete_by_key")
    with warehouse.transaction() as txn:
        txn.replace("t", tables[1])
        for id_ in (7, 8):
            update_df = warehouse.spark.sql(f"SELECT {id_}L AS id, 'SE' AS level")
            upkeep.overwrite_by_key(
                txn, "t", update_df, update_df, ["id"], upkeep.BY_ID
            )
    expected = [(id_, "SE" if id_ in (7, 8) else "EN") for id_ in range(NUM_RECORDS)]
    assert_same_rows(warehouse.table("t"), expected)
    assert [df.count() for df in join_inputs] == [first_joined, 1]


@pytest.fixture
def one_shuffle_partition(configure, monkeypatch):
    """Configure the session with far too few shuffle partitions for the test tables."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    configure(
        {
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        }
    )


def test_coverage_audit_scales_partitions_with_rows(
    spark, messy_folder, one_shuffle_partition
):
    assert len(audits.join_coverage_audit(spark, messy_folder).inputFiles()) > 1


def test_model_refresh_joins_only_means_of_affected_series(
    warehouse, tables, feeds, rows_given
):
    join_inputs = rows_given(trends, "keep_by_key")
    for name, df in zip(("salaries", "experience_levels"), tables):
        warehouse.replace(name, df)
    trends.refresh_models(warehouse, feeds[0])
    assert_same_rows(
        join_inputs[0].select("job_title", "salary_in_usd"), [("7", 1007.0)]
    )


def test_count_fields_matches_split_fields_size(spark):
    texts = [
        ("".join(text),) for size in range(6) for text in product('é,"\n', repeat=size)
    ]
    df = spark.createDataFrame(texts, "text string")
    text_col = F.col("text")
    assert df.filter(
        count_fields(text_col) == F.size(split_fields(text_col))
    ).count() == len(texts)


def test_load_validates_each_record_once(spark, warehouse):
    validation_count = spark.sparkContext.accumulator(0)

    def get_rejection_reason(id_: int) -> str | None:
        validation_count.add(1)
        return "odd" if id_ % 2 else None

    reason_col = F.udf(get_rejection_reason).asNondeterministic()("id").alias("reason")
    validated_df = spark.range(4, numPartitions=1).select(
        "id", reason_col, F.struct("id").alias("row")
    )
    with warehouse.transaction() as txn:
        loading.write_validated_records(txn, "t", validated_df)
    assert_same_rows(warehouse.table("t"), [(0,), (2,)])
    assert_same_rows(warehouse.table("t_quarantine"), [(1, "odd"), (3, "odd")])
    assert validation_count.value == 4


def test_group_deltas_join_only_rows_with_changed_ids(tables, feeds, rows_given):
    join_inputs = rows_given(maintenance, "spread_join")
    pending_df = changes.to_salary_events(feeds[0]).selectExpr(
        "id", "struct(* EXCEPT (id)) AS salaries"
    )
    deltas = maintenance.compute_group_deltas(*tables, pending_df)
    assert_same_rows(deltas.select("job_title", "n_rows"), [("7", -1)])
    assert max(df.count() for df in join_inputs) < SMALL_ROW_LIMIT


def test_history_join_inputs_are_small_and_exclude_null_ids(tables, feeds, rows_given):
    join_inputs, filter_inputs = (
        rows_given(history, name) for name in ("spread_join", "keep_by_key")
    )
    result_df = history.mean_changes_per_batch(*tables, *feeds)
    assert_same_rows(
        result_df.select("job_title", "level", "change_type"),
        [("7", "EN", "changed"), ("8", "EN", "changed"), ("8", "SE", "added")],
    )
    assert all(df.filter("id IS NULL").isEmpty() for df in join_inputs)
    assert max(df.count() for df in filter_inputs) < SMALL_ROW_LIMIT


def test_stale_means_audit_scales_partitions_with_rows(
    spark, messy_folder, one_shuffle_partition
):
    input_files = audits.stale_means_audit(spark, messy_folder).inputFiles()
    assert len([file for file in input_files if messy_folder not in file]) > 1
