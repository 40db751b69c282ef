"""Data quality checks for issues that silently distort mean salaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from wagecurve.functions.numbers import differs_beyond_tolerance
from wagecurve.functions.text import named_column, normalize_text
from wagecurve.operators.changes import explode_changed_ids
from wagecurve.operators.history import MEAN_TOLERANCE, change_type
from wagecurve.operators.joins import spread_join, union_by_name
from wagecurve.operators.ordered import last_before
from wagecurve.schema import GROUP_KEY, SALARY, SALARY_VALUES_SCHEMA
from wagecurve.session import small_tasks
from wagecurve.sources.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def audit_join_coverage(salaries: DataFrame, levels: DataFrame) -> DataFrame:
    """Return ids dropped or duplicated by the join of salaries and levels, with the reason."""
    combined = union_by_name(
        [
            salaries.selectExpr("id", "true AS paid"),
            levels.selectExpr("id", "level", "false AS paid"),
        ]
    )
    counts = (
        combined.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr("count_if(paid) AS n_salary_rows"),
            F.expr("count_if(NOT paid) AS n_level_rows"),
            F.expr("count(DISTINCT level) AS n_levels"),
        )
    )
    issue_sql = """CASE WHEN n_salary_rows = 0 THEN 'no_salary'
                    WHEN n_levels = 0 THEN 'no_level'
                    WHEN n_levels > 1 THEN 'conflicting_levels'
                    WHEN n_salary_rows > 1 OR n_level_rows > 1 THEN 'repeated' END AS issue"""
    issues = counts.selectExpr(
        "id", issue_sql, "n_salary_rows", "n_level_rows", "n_levels"
    )
    with small_tasks(salaries.sparkSession, combined):
        return materialize(issues.filter("issue IS NOT NULL"))


def find_spelling_variants(salaries: DataFrame) -> DataFrame:
    """Map case, whitespace and Unicode variants of a job title to its most frequent spelling."""
    title_counts = materialize(
        salaries.filter("job_title IS NOT NULL")
        .groupBy("job_title")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("normal_title", normalize_text(F.col("job_title")))
    )
    preferred_titles = (
        title_counts.groupBy("normal_title")
        .agg(
            F.count("*").alias("n_spellings"),
            F.expr("min_by(job_title, struct(-n_rows, job_title)) AS preferred_title"),
        )
        .filter("n_spellings > 1")
    )
    return spread_join(title_counts, preferred_titles, ["normal_title"]).select(
        "job_title", "normal_title", "n_rows", "preferred_title"
    )


def find_inconsistent_changes(
    salaries: DataFrame, salary_changes: DataFrame
) -> DataFrame:
    """Return changes that conflict with the prior table state, suggesting gaps in the feed."""
    change_cols = ["seq", "op", "old_id", "new_id"]
    row_images = (_row_image(f"{side}.").alias(side) for side in ("old_row", "new_row"))
    events = explode_changed_ids(salary_changes.select(*change_cols, *row_images))

    # Check an id's first change against stored rows, and later ones against the previous result.
    first_old_rows = events.groupBy("id").agg(
        F.min_by("old_row", "seq").alias("claimed")
    )
    stored_matches = (
        spread_join(salaries, first_old_rows, ["id"])
        .groupBy("id")
        .agg(F.bool_or(_row_image().eqNullSafe(F.col("claimed"))).alias("stored_match"))
    )
    state_after = F.expr("struct(id <=> new_id AS present, new_row AS row)")
    joined = spread_join(
        last_before(events, ["id"], "seq", prior=state_after),
        stored_matches,
        ["id"],
        "left",
    )
    checks = joined.selectExpr(
        *change_cols,
        "id",
        "nvl(prior.present, stored_match IS NOT NULL) AS present",
        "if(prior IS NULL, stored_match, prior.row <=> old_row) AS matches",
    )
    issue_sql = """CASE WHEN bool_or(id = old_id AND NOT present) THEN 'missing_row'
                    WHEN bool_or(id = old_id AND NOT matches) THEN 'stale_old_row'
                    WHEN bool_or(NOT (id <=> old_id) AND present) THEN 'overwrites_row' END"""
    issues = (
        checks.groupBy(*change_cols)
        .agg(F.expr(issue_sql).alias("issue"))
        .filter("issue IS NOT NULL")
    )
    null_id_rows = salary_changes.filter("old_id IS NULL AND new_id IS NULL")
    return issues.unionByName(
        null_id_rows.selectExpr(*change_cols, "'no_id' AS issue").distinct()
    )


def _row_image(prefix: str = "") -> Column:
    """Return a salary row's values as a non-null struct."""
    return F.struct(*(F.col(prefix + name) for name in SALARY_VALUES_SCHEMA.names))


def find_stale_means(
    stored: DataFrame, current: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return groups that are missing, obsolete or stale in the stored means table."""
    old = stored.selectExpr(
        *GROUP_KEY, *extra_cols, f"{SALARY} AS stored_mean", "true AS is_stored"
    )
    new = current.selectExpr(*GROUP_KEY, f"{SALARY} AS true_mean", "true AS is_current")
    issue = change_type(
        F.col("is_stored").isNotNull(),
        F.col("is_current").isNotNull(),
        differs_beyond_tolerance(
            F.col("stored_mean"), F.col("true_mean"), MEAN_TOLERANCE
        ),
        labels=("missing", "obsolete", "stale"),
    )
    return (
        old.join(new, list(GROUP_KEY), "full")
        .select(
            *GROUP_KEY, issue.alias("issue"), "stored_mean", "true_mean", *extra_cols
        )
        .filter("issue IS NOT NULL")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, empty and approximate distinct counts for each column in a single scan."""
    profiles = F.array(*(_profile_column(field) for field in df.schema))
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def _profile_column(field: StructField) -> Column:
    value = named_column(field.name)
    n_empty = F.count_if(
        value == "" if field.dataType == StringType() else F.lit(False)
    )
    sketch_input = value if field.dataType == LongType() else value.cast("string")
    # The HLL sketch ignores empty strings, so add one distinct value if any are present.
    n_distinct = F.hll_sketch_estimate(
        F.hll_sketch_agg(sketch_input, _SKETCH_PRECISION)
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("n_rows"),
        F.count_if(value.isNull()).alias("n_null"),
        n_empty.alias("n_empty"),
        (n_distinct + F.least(n_empty, F.lit(1))).alias("approx_distinct"),
    )


def column_min_max(df: DataFrame) -> DataFrame:
    """Return each column's index, name, type, row and non-null counts, and min/max as strings."""
    column_stats = (
        F.struct(
            F.lit(index).cast("long").alias("column_no"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(named_column(name)).alias("n_values"),
            F.min(named_column(name)).cast("string").alias("min_value"),
            F.max(named_column(name)).cast("string").alias("max_value"),
        )
        for index, (name, data_type) in enumerate(df.dtypes)
    )
    return df.agg(F.array(*column_stats).alias("described")).select(
        F.inline("described")
    )
