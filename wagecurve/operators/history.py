"""Reconstruct the history of records and mean salaries from change feeds.

States are derived from each id's adjacent events and means from running totals, which avoids
replaying the feed sequentially.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagecurve.functions.numbers import differs_beyond_tolerance
from wagecurve.operators.changes import to_level_events, to_salary_events
from wagecurve.operators.joins import (
    keep_by_key,
    prefilter_by_keys,
    spread_join,
    union_by_name,
)
from wagecurve.operators.means import (
    TOTAL_COLUMNS,
    group_totals,
    has_non_null_keys,
    level_counts,
    safe_mean,
    sum_totals,
    weighted_salaries,
    with_mean,
)
from wagecurve.operators.ordered import first_after, running_sums
from wagecurve.schema import COHORT_KEY, GROUP_KEY, SALARY
from wagecurve.sources.scratch import materialize

# Tolerance for treating two means as equal, relative to the larger one.
MEAN_TOLERANCE = 1e-9

_VERSION_VALUES = (*COHORT_KEY, SALARY)


def build_record_versions(salaries: DataFrame, salary_changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history for records with an id, with ``seq`` and time validity ranges."""
    events = to_salary_events(salary_changes, "changed_at")
    events = materialize(
        events.select("id", "seq", "changed_at", "deleted", *_VERSION_VALUES).distinct()
    )
    commit_info = F.struct("seq", "changed_at")
    first_events = events.groupBy("id").agg(F.min(commit_info).alias("closed"))
    initial_versions = salaries.filter("id IS NOT NULL").select("id", *_VERSION_VALUES)
    return union_by_name(
        [
            spread_join(initial_versions, first_events, ["id"], "left"),
            first_after(events, ["id"], "seq", closed=commit_info).filter(
                "NOT deleted"
            ),
        ]
    ).selectExpr(
        "id",
        *_VERSION_VALUES,
        "seq AS from_seq",
        "closed.seq AS to_seq",
        "changed_at AS valid_from",
        "closed.changed_at AS valid_to",
    )


def version_deltas(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the change in totals per key and ``seq``; a null ``seq`` holds the initial totals."""
    deltas = versions.selectExpr(
        *keys, SALARY, "stack(2, from_seq, copies, to_seq, -copies) AS (seq, copies)"
    )
    return group_totals(deltas.filter("copies > 0 OR seq IS NOT NULL"), [*keys, "seq"])


def means_after_each_change(
    salaries: DataFrame, levels: DataFrame, salary_changes: DataFrame
) -> DataFrame:
    """Return the row count and mean of every affected group after each salary change."""
    versions = weighted_salaries(
        build_record_versions(salaries, salary_changes), levels
    )
    deltas = materialize(version_deltas(versions, GROUP_KEY))
    running_totals = running_sums(deltas, GROUP_KEY, "seq", TOTAL_COLUMNS).filter(
        "seq IS NOT NULL"
    )
    return with_mean(running_totals).select("seq", *GROUP_KEY, "n_rows", SALARY)


def mean_changes_per_batch(
    salaries: DataFrame,
    levels: DataFrame,
    salary_changes: DataFrame,
    level_changes: DataFrame,
) -> DataFrame:
    """Return the group means added, changed or removed by each batch.

    Rows are aggregated to one per id or group and batch before windowing, so window partition
    size is bounded by the number of batches.
    """
    deltas = _batch_deltas(salaries, levels, _id_states(salary_changes, level_changes))
    initial_totals = group_totals(weighted_salaries(salaries, levels))
    group_deltas = (
        union_by_name([deltas, initial_totals])
        .groupBy(*GROUP_KEY, "batch_no")
        .agg(*sum_totals())
    )

    cumulative_window = Window.partitionBy(*GROUP_KEY).orderBy("batch_no")
    new_totals = {name: F.sum(name).over(cumulative_window) for name in TOTAL_COLUMNS}
    old_totals = {name: new_totals[name] - F.col(name) for name in TOTAL_COLUMNS}
    states = group_deltas.select(
        "batch_no",
        *GROUP_KEY,
        (old_totals["n_rows"] > 0).alias("existed"),
        (new_totals["n_rows"] > 0).alias("exists"),
        safe_mean(old_totals["salary_total"], old_totals["n_salaries"]).alias(
            "old_mean"
        ),
        safe_mean(new_totals["salary_total"], new_totals["n_salaries"]).alias(
            "new_mean"
        ),
    )
    change_label = change_type(
        F.col("existed"),
        F.col("exists"),
        differs_beyond_tolerance(F.col("old_mean"), F.col("new_mean"), MEAN_TOLERANCE),
    )
    return states.select(
        "batch_no",
        *GROUP_KEY,
        change_label.alias("change_type"),
        "old_mean",
        "new_mean",
    ).filter(has_non_null_keys(["batch_no", "change_type"]))


def change_type(
    existed: Column,
    exists: Column,
    differs: Column,
    labels: Sequence[str] = ("added", "removed", "changed"),
) -> Column:
    """Label a keyed value as added, removed or changed between two states; null if unchanged."""
    added, removed, changed = labels
    return (
        F.when(exists & ~existed, added)
        .when(existed & ~exists, removed)
        .when(differs, changed)
    )


def _id_states(salary_changes: DataFrame, level_changes: DataFrame) -> DataFrame:
    """Return each id's state before (``sign`` -1) and after (+1) every batch that contains it.

    A state is the id's latest received event in each feed; null means its stored rows still
    apply. A late-arriving event that is already superseded yields equal states, which cancel out.
    """
    salary_event = F.struct("seq", "deleted", *_VERSION_VALUES).alias("salary_event")
    level_event = F.struct("seq", "deleted", "level").alias("level_event")
    events = union_by_name(
        [
            to_salary_events(salary_changes, "batch_no").select(
                "id", "batch_no", salary_event
            ),
            to_level_events(level_changes, "batch_no").select(
                "id", "batch_no", level_event
            ),
        ]
    )
    event_cols = ["salary_event", "level_event"]
    batch_events = events.groupBy("id", "batch_no").agg(
        *(F.max(name).alias(name) for name in event_cols)
    )

    def build_state(sign: int, frame_end: int) -> Column:
        window = Window.partitionBy("id").orderBy("batch_no")
        window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        latest_events = (F.max(name).over(window).alias(name) for name in event_cols)
        return F.struct(F.lit(sign).alias("sign"), *latest_events)

    state_pairs = batch_events.withColumn(
        "states", F.array(build_state(-1, -1), build_state(1, Window.currentRow))
    )
    return materialize(state_pairs.select("id", "batch_no", F.inline("states")))


def _batch_deltas(
    salaries: DataFrame, levels: DataFrame, states: DataFrame
) -> DataFrame:
    """Return the signed totals that each id state contributes to its groups."""
    ids = states.select("id").distinct()
    salaries, levels = (
        keep_by_key(prefilter_by_keys(table, ids, ["id"]), ids, ["id"])
        for table in (salaries, levels)
    )
    stored_totals = group_totals(
        salaries.withColumn("copies", F.lit(1)), ["id", *COHORT_KEY]
    )
    salary_upserts = states.filter("NOT salary_event.deleted").selectExpr(
        "*",
        *(f"salary_event.{name}" for name in COHORT_KEY),
        "1L AS n_rows",
        f"bigint(salary_event.{SALARY} IS NOT NULL) AS n_salaries",
        f"CAST(nvl(salary_event.{SALARY}, 0) AS DECIMAL(38, 0)) AS salary_total",
    )
    with_salaries = spread_join(
        states.filter("salary_event IS NULL"), stored_totals, ["id"]
    )
    with_salaries = with_salaries.unionByName(salary_upserts)

    # States with a level event bypass the join, where a shared null key would cause data skew.
    level_upserts = with_salaries.filter("NOT level_event.deleted")
    with_levels = [
        spread_join(
            with_salaries.filter("level_event IS NULL"), level_counts(levels), ["id"]
        ),
        level_upserts.selectExpr("*", "level_event.level", "1L AS copies"),
    ]
    signed_totals = (f"sign * copies * {name} AS {name}" for name in TOTAL_COLUMNS)
    return (
        union_by_name(with_levels)
        .selectExpr(*GROUP_KEY, "batch_no", *signed_totals)
        .filter(has_non_null_keys(GROUP_KEY))
    )
