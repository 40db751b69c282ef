"""Resolve record lineage across chains of id changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagecurve.operators.changes import explode_changed_ids
from wagecurve.operators.joins import spread_join
from wagecurve.operators.ordered import first_after
from wagecurve.sources.scratch import materialize


def resolve_id_lineage(
    changes: DataFrame, overwriting_deletes: bool = False
) -> DataFrame:
    """Resolve each id change to its ``final_id``, number of ``hops`` and ``deleted`` flag.

    With ``overwriting_deletes``, a record also counts as deleted when an insert or id change
    overwrites its id. Each iteration extends every unresolved chain by its successor's chain
    (pointer jumping), so the iteration count is logarithmic in the length of the longest chain.
    """
    chains = materialize(_build_lineage_links(changes, overwriting_deletes))
    while not chains.filter("next_seq IS NOT NULL").isEmpty():
        chains = materialize(_extend_chains(chains))
    return chains.drop("next_seq")


def _build_lineage_links(changes: DataFrame, overwriting_deletes: bool) -> DataFrame:
    """Build a one-hop chain per id change, linked to the next change away from its new id."""
    id_changes = changes.filter("NOT (old_id <=> new_id)").select(
        "seq", "old_id", "new_id"
    )
    overwrite_event = F.expr("struct(seq, true AS removal)")
    if not overwriting_deletes:
        id_changes = id_changes.filter("old_id IS NOT NULL")
        overwrite_event = None
    id_events = materialize(explode_changed_ids(id_changes.distinct()))
    outgoing_event = F.when(
        F.expr("id = old_id"), F.expr("struct(seq, new_id IS NULL AS removal)")
    )
    return (
        first_after(
            id_events,
            ["id"],
            "seq",
            successor=outgoing_event.otherwise(overwrite_event),
        )
        .filter("id = new_id AND old_id IS NOT NULL")
        .selectExpr(
            "seq",
            "old_id",
            "new_id",
            "new_id AS final_id",
            "1L AS hops",
            "successor.removal <=> true AS deleted",
            "if(successor.removal, NULL, successor.seq) AS next_seq",
        )
    )


def _extend_chains(chains: DataFrame) -> DataFrame:
    successors = chains.select(
        "seq", F.struct("final_id", "hops", "deleted", "next_seq").alias("rest")
    )
    unresolved = chains.filter("next_seq IS NOT NULL")
    extended = spread_join(
        unresolved, successors.withColumnRenamed("seq", "next_seq"), ["next_seq"]
    )
    return chains.filter("next_seq IS NULL").unionByName(
        extended.selectExpr(
            "seq",
            "old_id",
            "new_id",
            "rest.final_id",
            "hops + rest.hops AS hops",
            "rest.deleted",
            "rest.next_seq",
        )
    )
