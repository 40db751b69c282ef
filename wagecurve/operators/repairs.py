"""Repair data quality issues found by the audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagecurve.operators.joins import (
    delete_by_key,
    get_latest_by_key,
    spread_join,
    union_by_name,
)
from wagecurve.operators.lineage import resolve_id_lineage
from wagecurve.operators.means import sum_totals, with_mean
from wagecurve.schema import GROUP_KEY
from wagecurve.sources.scratch import materialize


def deduplicate_salaries(salaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per unambiguous id with its ``n_copies``, and the rejected rows.

    The second DataFrame contains every row whose id is null or has conflicting records, including
    duplicates, with a ``reason``. Full rows are compared only for ids that occur more than once.
    """
    rows_with_id = salaries.filter("id IS NOT NULL")
    duplicate_ids = materialize(_find_duplicate_ids(rows_with_id))
    unique_rows = spread_join(rows_with_id, duplicate_ids, ["id"], "anti").selectExpr(
        "*", "1L AS n_copies"
    )
    duplicate_rows = materialize(
        spread_join(rows_with_id, duplicate_ids, ["id"], "semi")
    )

    distinct_rows = duplicate_rows.groupBy(*salaries.columns).agg(
        F.count("*").alias("n_copies")
    )
    conflicting_ids = _find_duplicate_ids(distinct_rows)
    deduplicated_rows = spread_join(distinct_rows, conflicting_ids, ["id"], "anti")
    conflicting_rows = spread_join(duplicate_rows, conflicting_ids, ["id"], "semi")
    rejected_rows = union_by_name([salaries.filter("id IS NULL"), conflicting_rows])
    reason = F.expr("if(id IS NULL, 'null_id', 'conflicting_id')")
    return unique_rows.unionByName(deduplicated_rows), rejected_rows.withColumn(
        "reason", reason
    )


def merge_title_variants(means: DataFrame, variants: DataFrame) -> DataFrame:
    """Merge the means for each job title's spelling variants under the preferred title.

    Totals are summed, so salaries are not rescanned. ``n_spellings`` counts the merged groups.
    """
    title_mapping = variants.select("job_title", "preferred_title")
    return with_mean(
        spread_join(means, title_mapping, ["job_title"], "left")
        .withColumn("job_title", F.coalesce("preferred_title", "job_title"))
        .groupBy(*GROUP_KEY)
        .agg(F.count("*").alias("n_spellings"), *sum_totals())
    )


def find_orphaned_levels(
    salaries: DataFrame, levels: DataFrame, changes: DataFrame
) -> DataFrame:
    """Find levels orphaned under an old ``id`` whose record has no level under its ``final_id``.

    Takes the current tables and the salary ``changes`` that produced them. Deleted or overwritten
    records get no level. Any other record gets the levels of its original id, provided it was the
    last to move off that id. Intermediate ids are ignored, as they may hold another record's levels.
    """
    non_null_levels = levels.filter("level IS NOT NULL")
    lineage = resolve_id_lineage(changes, overwriting_deletes=True)
    latest_id_changes = get_latest_by_key(lineage, ["old_id"], "seq").filter(
        "NOT deleted"
    )
    original_ids = (
        lineage.filter("NOT deleted").groupBy("final_id").agg(F.min_by("old_id", "seq"))
    )
    id_mapping = latest_id_changes.selectExpr("final_id", "old_id AS id").intersect(
        original_ids
    )
    orphaned_ids = delete_by_key(id_mapping, salaries, ["id"])
    ids_missing_level = delete_by_key(
        orphaned_ids, non_null_levels.selectExpr("id AS final_id"), ["final_id"]
    )
    return (
        spread_join(non_null_levels, ids_missing_level, ["id"])
        .select("id", "final_id", "level")
        .distinct()
    )


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    return df.groupBy("id").count().filter("count > 1").select("id")
