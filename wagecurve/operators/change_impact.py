"""Identify the records and groups affected by pending changes, for review before applying them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagecurve.operators.changes import explode_changed_ids
from wagecurve.operators.joins import keep_by_key, spread_join, union_by_name
from wagecurve.operators.means import (
    cohort_means,
    has_non_null_keys,
    level_counts,
    mean_salaries,
)
from wagecurve.schema import COHORT_KEY, GROUP_KEY, SALARY
from wagecurve.sources.scratch import materialize


def filter_effective_changes(
    level_changes: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Return changes to an id or level that affect salary rows, counted in ``n_salary_rows``."""
    change_cols = ["seq", "op", "old_id", "new_id", "old_level", "new_level"]
    modified = level_changes.filter(
        "NOT (old_id <=> new_id AND old_level <=> new_level)"
    )
    changes_by_id = explode_changed_ids(modified.select(*change_cols).distinct())
    counts = keep_by_key(
        salaries.groupBy("id").count(), explode_changed_ids(modified), ["id"]
    )
    matched = spread_join(changes_by_id, counts, ["id"])
    return matched.groupBy(*change_cols).agg(F.sum("count").alias("n_salary_rows"))


def lookup_change_levels(salary_changes: DataFrame, levels: DataFrame) -> DataFrame:
    """Return one row per salary change with the levels of its old and new ids.

    If an id has multiple levels, use the minimum and flag the change as ``ambiguous``.
    """
    change_cols = ["seq", "op", "old_id", "new_id"]
    level_lookup = (
        keep_by_key(levels, explode_changed_ids(salary_changes), ["id"])
        .groupBy("id")
        .agg(
            F.min("level").alias("level"),
            F.expr("min(level) != max(level) AS ambiguous"),
        )
    )
    changes_by_id = salary_changes.select(
        *change_cols, F.explode(F.array("old_id", "new_id")).alias("id")
    )
    return (
        spread_join(changes_by_id, level_lookup, ["id"], "left")
        .groupBy(*change_cols)
        .agg(
            F.expr("min(level) FILTER (WHERE id = old_id) AS old_level"),
            F.expr("min(level) FILTER (WHERE id = new_id) AS new_level"),
            F.expr("count_if(ambiguous) > 0 AS ambiguous"),
        )
    )


def get_affected_groups(
    salary_changes: DataFrame, levels: DataFrame, sides: Sequence[str] = ("old", "new")
) -> DataFrame:
    """Return the distinct non-null group keys of changed row images, for every level of each id."""
    row_images = union_by_name(
        salary_changes.selectExpr(
            f"{side}_id AS id", *(f"{side}_row.{key}" for key in COHORT_KEY)
        )
        for side in sides
    ).filter(has_non_null_keys(["id", *COHORT_KEY]))
    level_lookup = level_counts(keep_by_key(levels, row_images, ["id"]))
    return spread_join(row_images, level_lookup, ["id"]).select(*GROUP_KEY).distinct()


def get_group_members(
    salaries: DataFrame, levels: DataFrame, groups: DataFrame
) -> DataFrame:
    """Join salaries to levels, filtering to the given distinct groups before the join."""
    candidates = spread_join(salaries, materialize(groups), COHORT_KEY)
    return candidates.join(levels.hint("merge"), ["id", "level"]).select(
        "id", *GROUP_KEY, SALARY
    )


def means_for_groups(
    salaries: DataFrame, levels: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the row count and mean for each of the given distinct groups, including empty ones."""
    groups = materialize(groups)
    means = mean_salaries(keep_by_key(salaries, groups, COHORT_KEY), levels)
    return groups.join(means, list(GROUP_KEY), "left").select(
        *GROUP_KEY, F.zeroifnull("n_rows").alias("n_rows"), SALARY
    )


def cohort_means_for_level_changes(
    level_changes: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Return one row per level change and matching cohort, with the cohort's row count and mean."""
    changes = level_changes.selectExpr(
        "seq",
        "nvl(new_id, old_id) AS id",
        "if(new_id IS NULL, old_level, new_level) AS level",
    )
    cohort_lookup = (
        keep_by_key(salaries, changes, ["id"]).select("id", *COHORT_KEY).distinct()
    )
    changes_with_cohorts = spread_join(changes.distinct(), cohort_lookup, ["id"])
    return spread_join(changes_with_cohorts, cohort_means(salaries), COHORT_KEY).select(
        "seq", *COHORT_KEY, "id", "level", "n_rows", F.col(SALARY).alias("cohort_mean")
    )
