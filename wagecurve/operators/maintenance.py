"""Incrementally update stored means using only the changed ids.

A *delta* is the change in a group's totals. Only rows of changed ids contribute to it, so the
other members of a group are never shuffled or re-aggregated, regardless of group size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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
    sum_totals,
    with_mean,
)
from wagecurve.schema import COHORT_KEY, GROUP_KEY, LEVELS_TABLE, SALARIES_TABLE, SALARY


def get_pending_events(
    events: Mapping[str, DataFrame], applied_seqs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per id with unapplied changes, with a column for each table's latest event.

    An event is null if the table's ``applied_seqs`` has the same or a newer ``seq`` for that
    ``id``. This makes redelivery idempotent and discards stale, late-arriving changes.
    """
    incoming = union_by_name(
        df.select("id", F.struct("seq", *df.drop("id", "seq").columns).alias(table))
        for table, df in events.items()
    )
    latest_event_aggs = (
        F.expr(
            f"if(max({table}).seq <= max({table}_seq), NULL, max({table})) AS {table}"
        )
        for table in events
    )
    high_watermarks = union_by_name(
        df.withColumnRenamed("seq", f"{table}_seq")
        for table, df in applied_seqs.items()
    )
    return (
        union_by_name([incoming, keep_by_key(high_watermarks, incoming, ["id"])])
        .groupBy("id")
        .agg(*latest_event_aggs)
        .filter(" OR ".join(f"{table} IS NOT NULL" for table in events))
    )


def get_table_events(pending_events: DataFrame, table: str) -> DataFrame:
    """Extract and flatten one table's events from the output of ``get_pending_events``."""
    return pending_events.filter(F.col(table).isNotNull()).select("id", f"{table}.*")


def compute_group_deltas(
    salaries: DataFrame, levels: DataFrame, pending_events: DataFrame
) -> DataFrame:
    """Compute the non-zero group deltas caused by pending events on either table.

    Every row of a changed id is weighted by its count before and after the events. A joined pair
    then changes by after * after - before * before, which also holds when an id is renumbered or
    changes in both tables at once.
    """
    salary_rows = _with_before_after_weights(
        salaries, pending_events, SALARIES_TABLE, [*COHORT_KEY, SALARY]
    )
    level_rows = (
        _with_before_after_weights(levels, pending_events, LEVELS_TABLE, ["level"])
        .groupBy("id", "level")
        .agg(
            F.sum("before").alias("levels_before"), F.sum("after").alias("levels_after")
        )
    )
    joined = (
        spread_join(salary_rows, level_rows, ["id"])
        .filter(has_non_null_keys(GROUP_KEY))
        .withColumn("copies", F.expr("after * levels_after - before * levels_before"))
    )
    return group_totals(joined).filter(
        " OR ".join(f"{name} != 0" for name in TOTAL_COLUMNS)
    )


def _with_before_after_weights(
    stored: DataFrame,
    pending_events: DataFrame,
    table: str,
    value_columns: Sequence[str],
) -> DataFrame:
    has_events = table in pending_events.columns
    after_weight = f"int({table} IS NULL)" if has_events else "1"
    weights = pending_events.selectExpr("id", "1 AS before", f"{after_weight} AS after")
    existing_rows = spread_join(
        prefilter_by_keys(stored.select("id", *value_columns), pending_events, ["id"]),
        weights,
        ["id"],
    )
    if not has_events:
        return existing_rows
    upserts = get_table_events(pending_events, table).filter("NOT deleted")
    return existing_rows.unionByName(
        upserts.selectExpr("id", *value_columns, "0 AS before", "1 AS after")
    )


def apply_mean_deltas(means: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the deltas to the means and drop groups that become empty."""
    combined = means.select(*deltas.columns).unionByName(deltas)
    return with_mean(combined.groupBy(*GROUP_KEY).agg(*sum_totals())).filter(
        "n_rows != 0"
    )
