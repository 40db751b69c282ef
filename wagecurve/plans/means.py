"""Build the stored means and incrementally maintain them to match a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagecurve.operators.change_impact import get_affected_groups
from wagecurve.operators.changes import (
    apply_events,
    committed_before,
    to_level_events,
    to_salary_events,
)
from wagecurve.operators.history import mean_changes_per_batch
from wagecurve.operators.joins import delete_by_key, union_by_name
from wagecurve.operators.means import mean_salaries
from wagecurve.plans.loading import load_new_files
from wagecurve.plans.upkeep import (
    BY_SERIES,
    build_means,
    ensure_means,
    merge_events,
    overwrite_by_key,
)
from wagecurve.schema import GROUP_KEY, LEVELS_TABLE, MEANS_TABLE, SALARIES_TABLE
from wagecurve.session import small_tasks
from wagecurve.sources.scratch import materialize
from wagecurve.sources.tables import Transaction
from wagecurve.warehouse import Warehouse

MEAN_HISTORY_TABLE = "mean_history"


def rebuild_means(
    warehouse: Warehouse,
    salaries: str = SALARIES_TABLE,
    levels: str = LEVELS_TABLE,
    means: str = MEANS_TABLE,
) -> None:
    """Fully recompute the means table from the stored salaries and levels."""
    with warehouse.transaction() as tables:
        build_means(tables, salaries, levels, means)


def maintain_means(
    warehouse: Warehouse,
    salary_changes: DataFrame | None = None,
    level_changes: DataFrame | None = None,
) -> None:
    """Apply change feeds to the stored salaries, levels and means in a single transaction."""
    with warehouse.transaction() as tables:
        apply_changes(tables, salary_changes, level_changes)


def apply_changes(
    tables: Transaction,
    salary_changes: DataFrame | None,
    level_changes: DataFrame | None,
) -> DataFrame:
    """Apply change feeds inside a transaction and return the deltas of the affected groups."""
    ensure_means(tables)
    events = {}
    if salary_changes is not None:
        events[SALARIES_TABLE] = to_salary_events(salary_changes)
    if level_changes is not None:
        events[LEVELS_TABLE] = to_level_events(level_changes)
    return merge_events(tables, events)


def load_and_update_means(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load new files and return the means with ``n_added``, each group's count of new joined rows."""
    with warehouse.transaction() as tables:
        ensure_means(tables)
        deltas = load_new_files(tables, folder)
    means = tables.table(MEANS_TABLE)
    if deltas is None:
        return means.withColumn("n_added", F.lit(0).cast("long"))
    added_counts = deltas.selectExpr(*GROUP_KEY, "n_rows AS n_added")
    return means.join(added_counts, list(GROUP_KEY), "left").fillna({"n_added": 0})


def invalidate_affected_means(warehouse: Warehouse, salary_changes: DataFrame) -> None:
    """Delete the stored means affected by pending updates and deletes, leaving inputs unchanged.

    The table is then incomplete, so the next job that maintains it rebuilds it first.
    """
    pending = salary_changes.filter("op IN ('update', 'delete')")
    with warehouse.transaction() as tables:
        ensure_means(tables)
        affected_groups = materialize(
            get_affected_groups(pending, tables.table(LEVELS_TABLE), ["old"])
        )
        tables.rewrite(
            MEANS_TABLE,
            affected_groups,
            BY_SERIES,
            lambda existing: delete_by_key(existing, affected_groups, GROUP_KEY),
        )


def means_at(
    as_of: datetime,
    salaries: DataFrame,
    levels: DataFrame,
    salary_changes: DataFrame,
    level_changes: DataFrame,
) -> DataFrame:
    """Compute point-in-time means by replaying the feeds onto snapshots taken before they began."""
    is_before_cutoff = committed_before(as_of)
    means = mean_salaries(
        apply_events(
            salaries, to_salary_events(salary_changes.filter(is_before_cutoff))
        ),
        apply_events(levels, to_level_events(level_changes.filter(is_before_cutoff))),
    )
    with small_tasks(means.sparkSession, salaries, levels):
        return materialize(means)


def record_mean_history(
    warehouse: Warehouse,
    salaries: DataFrame,
    levels: DataFrame,
    salary_changes: DataFrame,
    level_changes: DataFrame,
) -> None:
    """Write each batch's changes to the means, overwriting any existing history for that batch.

    ``salaries`` and ``levels`` are snapshots taken before the change feeds began.
    """
    feeds = salary_changes, level_changes
    batches = union_by_name(feed.select("batch_no") for feed in feeds).distinct()
    with small_tasks(warehouse.spark, salaries, levels):
        history = materialize(mean_changes_per_batch(salaries, levels, *feeds))
    with warehouse.transaction() as tables:
        overwrite_by_key(
            tables, MEAN_HISTORY_TABLE, batches, history, ["batch_no"], "batch_no"
        )
