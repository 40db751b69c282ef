"""Data quality checks and repairs."""

from pyspark.sql import DataFrame, SparkSession

from wagecurve.operators import audits, repairs
from wagecurve.operators.changes import apply_events, to_level_events, to_salary_events
from wagecurve.operators.legacy_triggers import replay_triggers
from wagecurve.operators.means import has_non_null_keys, mean_salaries
from wagecurve.plans.loading import deduplicate_table
from wagecurve.schema import CORRECTED_SALARIES_TABLE, GROUP_KEY, SALARY
from wagecurve.session import small_tasks
from wagecurve.sources.dataset import Dataset
from wagecurve.sources.scratch import materialize


def join_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids that are dropped or duplicated when joining salaries to levels."""
    return audits.audit_join_coverage(*Dataset(spark, folder).salaries_and_levels())


def build_salaries_correct(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the deduplicated salaries table, with one row per id."""
    warehouse = Dataset(spark, folder).working_copy("salaries")
    deduplicate_table(warehouse)
    return warehouse.table(CORRECTED_SALARIES_TABLE)


def title_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find job title variants that split a series, along with their canonical spelling."""
    return audits.find_spelling_variants(Dataset(spark, folder)["salaries"])


def change_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find salary changes that are inconsistent with the table state they are applied to."""
    data = Dataset(spark, folder)
    return audits.find_inconsistent_changes(data["salaries"], data["salary_changes"])


def stale_means_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the means before the pending changes with a full rebuild after them."""
    data = Dataset(spark, folder)
    stored = mean_salaries(*data.salaries_and_levels())
    return _compare_with_rebuild(data, stored)


def legacy_mean_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups that legacy row triggers would miscalculate, with the last change to write each."""
    data = Dataset(spark, folder)
    legacy_means = replay_triggers(*data.salaries_and_levels(), *data.change_feeds())
    return _compare_with_rebuild(
        data, legacy_means.filter(has_non_null_keys(GROUP_KEY)), "written_by", "seq"
    )


def means_with_unified_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the means after merging titles that differ only in case, whitespace or Unicode form."""
    salaries, levels = Dataset(spark, folder).salaries_and_levels()
    variants = audits.find_spelling_variants(salaries)
    merged_means = repairs.merge_title_variants(
        mean_salaries(salaries, levels), variants
    )
    return merged_means.select(*GROUP_KEY, "n_spellings", "n_salaries", SALARY)


def levels_to_reattach(spark: SparkSession, folder: str) -> DataFrame:
    """Find levels orphaned by salary id changes, with the id each should be reassigned to."""
    data = Dataset(spark, folder)
    salary_changes, level_changes = data.change_feeds()
    salary_ids = apply_events(
        data["salaries"].select("id").distinct(), to_salary_events(salary_changes)
    )
    levels = apply_events(
        data["experience_levels"].distinct(), to_level_events(level_changes)
    )
    return repairs.find_orphaned_levels(salary_ids, levels, salary_changes)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return missing value counts and approximate distinct counts for each salaries column."""
    return audits.profile_columns(Dataset(spark, folder)["salaries"])


def _compare_with_rebuild(data: Dataset, stored: DataFrame, *carried: str) -> DataFrame:
    rebuilt_means = mean_salaries(*_apply_change_feeds(data))
    with small_tasks(data.spark, *data.salaries_and_levels()):
        return materialize(audits.find_stale_means(stored, rebuilt_means, *carried))


def _apply_change_feeds(data: Dataset) -> tuple[DataFrame, DataFrame]:
    return (
        apply_events(data["salaries"], to_salary_events(data["salary_changes"])),
        apply_events(data["experience_levels"], to_level_events(data["level_changes"])),
    )
