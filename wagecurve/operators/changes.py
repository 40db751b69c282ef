"""Apply change data capture (CDC) feeds to the salaries and levels tables.

Changes are ordered and deduplicated by ``seq``. Each change deletes all rows with its ``old_id``,
then upserts its new values as the only row for its ``new_id``. Only the latest event per id
matters, so an entire feed is applied with one aggregation.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagecurve.operators.joins import (
    delete_by_key,
    get_latest_by_key,
    split_by_bloom_filter,
    union_by_name,
)
from wagecurve.schema import SALARY_VALUES_SCHEMA


def explode_changed_ids(changes: DataFrame) -> DataFrame:
    """Explode each change into one row per distinct non-null old or new ``id``."""
    ids = F.explode(F.array_distinct(F.array("old_id", "new_id")))
    return changes.withColumn("id", ids).filter("id IS NOT NULL")


def to_salary_events(changes: DataFrame, *carried: str) -> DataFrame:
    """Convert salary changes to events with ``id``, ``seq``, ``deleted`` and the new values."""
    return _to_events(
        changes, [f"new_row.{name}" for name in SALARY_VALUES_SCHEMA.names], carried
    )


def to_level_events(changes: DataFrame, *carried: str) -> DataFrame:
    """Convert level changes to events with ``id``, ``seq``, ``deleted`` and the new ``level``."""
    return _to_events(changes, ["new_level AS level"], carried)


def _to_events(
    changes: DataFrame, value_exprs: Sequence[str], carried: Sequence[str]
) -> DataFrame:
    return explode_changed_ids(changes).selectExpr(
        "id", "seq", "NOT (id <=> new_id) AS deleted", *value_exprs, *carried
    )


def apply_events(table: DataFrame, events: DataFrame) -> DataFrame:
    """Apply the latest event per id, preserving unaffected rows, including duplicates."""
    upserts = (
        get_latest_by_key(events, ["id"], "seq")
        .filter("NOT deleted")
        .select(*table.columns)
    )
    candidates, unaffected = split_by_bloom_filter(
        table, events.select("id").distinct(), ["id"]
    )
    return union_by_name(
        [unaffected, delete_by_key(candidates, events, ["id"]), upserts]
    )


def committed_before(cutoff: datetime) -> Column:
    """Match changes committed strictly before ``cutoff``, treating a naive datetime as UTC."""
    return F.col("changed_at") < F.lit(
        cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)
    )
