"""Incremental maintenance of the stored tables under inserts, updates and deletes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecurve.operators.changes import to_salary_events
from wagecurve.operators.joins import union_by_name
from wagecurve.plans import loading, means, upkeep
from wagecurve.schema import GROUP_KEY, MEANS_TABLE, SALARIES_TABLE, SALARY
from wagecurve.sources.dataset import Dataset


def maintain_mean_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending salary and level changes and return the stored means."""
    dataset = Dataset(spark, folder)
    return _maintain_means(
        dataset,
        salary_changes=dataset["salary_changes"],
        level_changes=dataset["level_changes"],
    )


def maintain_on_salary_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply only the pending salary inserts and return the stored means."""
    return _maintain_means_for_op(Dataset(spark, folder), "salary_changes", "insert")


def maintain_on_salary_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply only the pending salary updates and return the stored means."""
    return _maintain_means_for_op(Dataset(spark, folder), "salary_changes", "update")


def maintain_on_salary_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Apply only the pending salary deletes and return the stored means."""
    return _maintain_means_for_op(Dataset(spark, folder), "salary_changes", "delete")


def maintain_on_level_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply only the pending level inserts and return the stored means."""
    return _maintain_means_for_op(Dataset(spark, folder), "level_changes", "insert")


def maintain_on_level_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply only the pending level updates and return the stored means."""
    return _maintain_means_for_op(Dataset(spark, folder), "level_changes", "update")


def maintain_on_level_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Apply only the pending level deletes and return the stored means."""
    return _maintain_means_for_op(Dataset(spark, folder), "level_changes", "delete")


def merge_salary_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the salary change feed into the salaries table and return the result."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("salaries")
    with warehouse.transaction() as txn:
        upkeep.merge_events(
            txn, {SALARIES_TABLE: to_salary_events(dataset["salary_changes"])}
        )
    return warehouse.table(SALARIES_TABLE)


def load_csv_and_update_means(spark: SparkSession, folder: str) -> DataFrame:
    """Load the salary CSV files and return each group's updated mean and added row count."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("salaries", "experience_levels")
    updated_means = means.load_and_update_means(
        warehouse, dataset.csv_folder("salary_csv")
    )
    return updated_means.select(*GROUP_KEY, SALARY, "n_added")


def means_follow_every_write(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the stored means after each of five writes, with no explicit refresh.

    The writes are a CSV load, a CSV upsert, a merge of both change feeds, a restore of the
    original salaries, and a second merge of the feeds.
    """
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("salaries", "experience_levels")
    means.rebuild_means(warehouse)
    csv_folder = dataset.csv_folder("salary_csv")
    writes = (
        partial(loading.load_csv, warehouse, csv_folder),
        partial(loading.upsert_csv, warehouse, csv_folder),
        partial(means.maintain_means, warehouse, *dataset.change_feeds()),
        partial(warehouse.replace, SALARIES_TABLE, dataset["salaries"]),
        partial(means.maintain_means, warehouse, *dataset.change_feeds()),
    )
    snapshots = []
    for write_no, write in enumerate(writes, start=1):
        write()
        stored_means = warehouse.table(MEANS_TABLE)
        snapshots.append(
            stored_means.selectExpr(
                f"{write_no}L AS write_no", *GROUP_KEY, "n_rows", SALARY
            )
        )
    return union_by_name(snapshots)


def delete_changed_means(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the stored means invalidated by pending salary changes and return the rest."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("salaries", "experience_levels")
    means.invalidate_affected_means(warehouse, dataset["salary_changes"])
    return warehouse.table(MEANS_TABLE).select(*GROUP_KEY, SALARY)


def _maintain_means_for_op(dataset: Dataset, feed_name: str, op: str) -> DataFrame:
    return _maintain_means(
        dataset, **{feed_name: dataset[feed_name].filter(F.col("op") == op)}
    )


def _maintain_means(dataset: Dataset, **feeds: DataFrame) -> DataFrame:
    warehouse = dataset.working_copy("salaries", "experience_levels")
    means.maintain_means(warehouse, **feeds)
    return warehouse.table(MEANS_TABLE).select(*GROUP_KEY, SALARY)
