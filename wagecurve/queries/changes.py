"""Change feed impact analysis and the resulting history of records and means."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wagecurve.operators import change_impact, history
from wagecurve.operators.changes import apply_events, to_salary_events
from wagecurve.operators.legacy_triggers import replay_triggers
from wagecurve.operators.lineage import resolve_id_lineage
from wagecurve.plans.means import MEAN_HISTORY_TABLE, means_at, record_mean_history
from wagecurve.schema import GROUP_KEY, SALARY
from wagecurve.sources.dataset import Dataset

END_OF_OCTOBER_2026 = datetime(2026, 11, 1, tzinfo=UTC)


def effective_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the level changes that match an existing salary record, excluding no-ops."""
    data = Dataset(spark, folder)
    return change_impact.filter_effective_changes(
        data["level_changes"], data["salaries"]
    )


def salary_change_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the level of each changed salary record before and after the change."""
    data = Dataset(spark, folder)
    return change_impact.lookup_change_levels(
        data["salary_changes"], data["experience_levels"]
    )


def changed_group_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored salaries that share a group with a changed record."""
    data = Dataset(spark, folder)
    salaries, levels = data.salaries_and_levels()
    groups = change_impact.get_affected_groups(data["salary_changes"], levels)
    return change_impact.get_group_members(salaries, levels, groups)


def means_for_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the salary changes and return the size and mean of only the affected groups."""
    data = Dataset(spark, folder)
    salaries, levels = data.salaries_and_levels()
    updated_salaries = apply_events(salaries, to_salary_events(data["salary_changes"]))
    groups = change_impact.get_affected_groups(data["salary_changes"], levels)
    return change_impact.means_for_groups(updated_salaries, levels, groups)


def level_change_cohort_means(spark: SparkSession, folder: str) -> DataFrame:
    """For each level change, return the mean salary of its record's cohort across all levels."""
    data = Dataset(spark, folder)
    return change_impact.cohort_means_for_level_changes(
        data["level_changes"], data["salaries"]
    )


def means_as_of(
    spark: SparkSession, folder: str, instant: datetime = END_OF_OCTOBER_2026
) -> DataFrame:
    """Return the point-in-time means as of ``instant``."""
    data = Dataset(spark, folder)
    means = means_at(instant, *data.salaries_and_levels(), *data.change_feeds())
    return means.select(*GROUP_KEY, "n_salaries", SALARY)


def mean_changes_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the history of means added, changed and removed by each batch."""
    data = Dataset(spark, folder)
    warehouse = data.working_copy()
    record_mean_history(warehouse, *data.salaries_and_levels(), *data.change_feeds())
    return warehouse.table(MEAN_HISTORY_TABLE)


def mean_after_each_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running size and mean of the affected groups after each salary change."""
    data = Dataset(spark, folder)
    return history.means_after_each_change(
        *data.salaries_and_levels(), data["salary_changes"]
    )


def salary_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every version of each salary record with its validity period (SCD Type 2)."""
    data = Dataset(spark, folder)
    versions = history.build_record_versions(data["salaries"], data["salary_changes"])
    return data.working_copy().replace("salary_versions", versions)


def renumbered_id_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final id of each renumbered salary record, for reassigning orphaned levels."""
    return resolve_id_lineage(Dataset(spark, folder)["salary_changes"])


def legacy_trigger_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the legacy row triggers and return the means, with the change that wrote each row."""
    data = Dataset(spark, folder)
    return replay_triggers(*data.salaries_and_levels(), *data.change_feeds())
