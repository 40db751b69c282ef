"""Write to the salaries and levels while keeping the stored means consistent with a full rebuild.

Salaries, levels and the applied-changes ledgers are partitioned by id range, and the means by
series. A change reads and rewrites only the partitions of the ids and series it affects.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagecurve.operators.joins import (
    delete_by_key,
    keep_by_key,
    prefilter_by_keys,
    union_by_name,
)
from wagecurve.operators.maintenance import (
    get_table_events,
    compute_group_deltas,
    apply_mean_deltas,
    get_pending_events,
)
from wagecurve.operators.means import group_totals, mean_salaries, weighted_salaries
from wagecurve.schema import (
    APPLIED_CHANGES_SCHEMA,
    GROUP_KEY,
    LEVELS_TABLE,
    MEANS_TABLE,
    SALARIES_SCHEMA,
    SALARIES_TABLE,
    SERIES_KEY,
)
from wagecurve.session import small_tasks
from wagecurve.sources.scratch import materialize
from wagecurve.sources.tables import Transaction

# Consecutive ids share a partition, so new records touch few partitions.
BY_ID = "id div 1024"
BY_SERIES = ", ".join(SERIES_KEY)

_INPUTS = [SALARIES_TABLE, LEVELS_TABLE]
_INPUTS_MARK = "inputs_of_means"


@contextmanager
def means_following(tables: Transaction) -> Iterator[None]:
    """On exit, rebuild any means table left stale by the block's writes to its inputs."""
    initial_revisions = {name: tables.revisions(name) for name in tables.names()}
    yield
    for means, inputs in tables.mark(_INPUTS_MARK, {}).items():
        inputs_changed = any(
            tables.revisions(name) != initial_revisions.get(name) for name in inputs
        )
        if inputs_changed and not tables.is_current(means, inputs):
            build_means(tables, *inputs, means)


def build_means(tables: Transaction, salaries: str, levels: str, means: str) -> None:
    """Fully recompute a means table and register its inputs so that later writes refresh it."""
    inputs = tables.table(salaries), tables.table(levels)
    with small_tasks(tables.spark, *inputs):
        tables.replace(means, mean_salaries(*inputs))
    tables.mark_current(means, [salaries, levels])
    tables.set_mark(
        _INPUTS_MARK, tables.mark(_INPUTS_MARK, {}) | {means: [salaries, levels]}
    )


def ensure_means(tables: Transaction) -> None:
    """Build the means if they are missing, incomplete or out of sync with the salaries and levels."""
    tables.create_if_absent(SALARIES_TABLE, SALARIES_SCHEMA)
    if not tables.is_current(MEANS_TABLE, _INPUTS):
        build_means(tables, *_INPUTS, MEANS_TABLE)


def append_rows(tables: Transaction, table: str, rows: DataFrame) -> DataFrame | None:
    """Append rows to a table. If up-to-date means depend on it, update them and return the deltas."""
    if not _is_current_means_input(tables, table):
        tables.append(table, rows)
        return None
    rows = materialize(union_by_name([tables.table(table).limit(0), rows]))
    ids = rows.select("id").distinct()

    def get_matching_rows(name: str) -> DataFrame:
        return keep_by_key(
            prefilter_by_keys(tables.around(name, rows, BY_ID), ids, ["id"]),
            ids,
            ["id"],
        )

    join_inputs = (
        rows if name == table else get_matching_rows(name) for name in _INPUTS
    )
    deltas = group_totals(weighted_salaries(*join_inputs, both_large=False))
    tables.append(table, rows)
    return _update_stored_means(tables, deltas)


def upsert_rows(tables: Transaction, table: str, rows: DataFrame) -> None:
    """Upsert rows by id and update any dependent means. ``rows`` must be unique by id."""
    event = F.struct(F.lit(False).alias("deleted"), F.expr("* EXCEPT (id)"))
    _store_events(tables, rows.select("id", event.alias(table)))


def merge_events(
    tables: Transaction, events: Mapping[str, DataFrame]
) -> DataFrame | None:
    """Merge events into their target tables and return any deltas to the stored means.

    ``<table>_applied`` tracks the latest ``seq`` for each changed id, so an out-of-order change
    cannot overwrite a newer one or reinsert a deleted row. The ledger is reset when its table has
    been replaced, so changes rolled back by a restore can be reapplied.
    """
    if not events:
        raise ValueError("Give at least one change feed")
    for table, rows in events.items():
        tables.create_if_absent(table, rows.drop("seq", "deleted").schema)
    ledgers = {table: _ledger_table(tables, table) for table in events}
    applied = {
        table: tables.around(ledgers[table], rows, BY_ID)
        for table, rows in events.items()
    }
    with small_tasks(tables.spark):
        pending = materialize(get_pending_events(events, applied))
        for table, ledger in ledgers.items():
            latest_seqs = get_table_events(pending, table).select("id", "seq")
            overwrite_by_key(tables, ledger, latest_seqs, latest_seqs, ["id"], BY_ID)
        return _store_events(tables, pending)


def overwrite_by_key(
    tables: Transaction,
    table: str,
    affected_keys: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    partition_by: str,
) -> None:
    """Delete the existing rows whose key is in ``affected_keys`` and insert ``rows``.

    ``partition_by`` must be derived from the key columns. A key containing a null matches no rows.
    """
    tables.create_if_absent(table, rows.schema)
    tables.rewrite(
        table,
        affected_keys,
        partition_by,
        lambda existing: union_by_name(
            [delete_by_key(existing, affected_keys, key), rows]
        ),
        key,
    )


def _store_events(tables: Transaction, pending: DataFrame) -> DataFrame | None:
    changed_tables = pending.drop("id").columns
    deltas = None
    if any(_is_current_means_input(tables, table) for table in changed_tables):
        deltas = compute_group_deltas(
            *(tables.around(name, pending, BY_ID) for name in _INPUTS), pending
        )
    for table in changed_tables:
        events = get_table_events(pending, table)
        rows = events.filter("NOT deleted").drop("seq", "deleted")
        overwrite_by_key(tables, table, events, rows, ["id"], BY_ID)
    return None if deltas is None else _update_stored_means(tables, deltas)


def _ledger_table(tables: Transaction, table: str) -> str:
    ledger = f"{table}_applied"
    if tables.mark(ledger) != tables.origin(table):
        tables.create(
            ledger,
            APPLIED_CHANGES_SCHEMA,
            BY_ID,
            expected_rows=tables.table(table).count(),
        )
        tables.set_mark(ledger, tables.origin(table))
    return ledger


def _is_current_means_input(tables: Transaction, table: str) -> bool:
    return table in _INPUTS and tables.is_current(MEANS_TABLE, _INPUTS)


def _update_stored_means(tables: Transaction, deltas: DataFrame) -> DataFrame:
    deltas = materialize(deltas)
    tables.rewrite(
        MEANS_TABLE,
        deltas,
        BY_SERIES,
        lambda existing: apply_mean_deltas(existing, deltas),
        GROUP_KEY,
    )
    tables.mark_current(MEANS_TABLE, _INPUTS)
    return deltas
