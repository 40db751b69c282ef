"""Reproduce the means table written by legacy row triggers, to explain post-migration differences.

Databases that maintained the means with one trigger per table and operation drift from the
true means in four ways, all reproduced here:

* A group that loses its last member is retained with a null mean.
* A level insert or update stores the mean of the whole cohort under that one level.
* A level delete drops the group even if members remain, and updates to or from null are missed.
* A failed lookup inserts a row with a null key, and these rows accumulate.

Each change is applied to its table and then fires its trigger once, with its own row images. If an
id has several levels or cohorts, the key uses the smallest, but a level change averages across the
cohorts of all the id's salary rows. Only the last write per key is visible in the final table, so
only that write is evaluated, against the rows valid at that time. Unchanged ids are valid
throughout and contribute only through their group totals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagecurve.operators.history import build_record_versions, version_deltas
from wagecurve.operators.joins import (
    keep_by_key,
    get_latest_by_key,
    prefilter_by_keys,
    split_by_bloom_filter,
    spread_join,
    union_by_name,
)
from wagecurve.operators.means import (
    TOTAL_COLUMNS,
    group_totals,
    has_non_null_keys,
    level_counts,
    mean_salaries,
    sum_totals,
    with_mean,
)
from wagecurve.operators.ordered import last_before, running_sums
from wagecurve.schema import COHORT_KEY, GROUP_KEY, SALARY
from wagecurve.session import small_tasks
from wagecurve.sources.scratch import materialize

# Identifies and orders the writes: a change writes its old row image before its new one.
_WRITE = ["tick", "is_new"]
_BEFORE_ALL_TICKS = -(2**65)


def replay_triggers(
    salaries: DataFrame,
    levels: DataFrame,
    salary_changes: DataFrame,
    level_changes: DataFrame,
) -> DataFrame:
    """Return the means after both feeds; ``written_by`` and ``seq`` identify each row's source."""
    with small_tasks(salaries.sparkSession, salaries, levels):
        salary_rows = salaries.select("id", *COHORT_KEY, SALARY)
        return materialize(
            _replay_changes(salary_rows, levels, salary_changes, level_changes)
        )


def _replay_changes(
    salaries: DataFrame,
    levels: DataFrame,
    salary_changes: DataFrame,
    level_changes: DataFrame,
) -> DataFrame:
    images = materialize(
        union_by_name(
            [_salary_change_images(salary_changes), _level_change_images(level_changes)]
        )
    )
    changed_ids = materialize(images.select("id").filter("id IS NOT NULL").distinct())
    candidates, unchanged_salaries = split_by_bloom_filter(
        salaries, changed_ids, ["id"]
    )
    candidate_salaries = materialize(candidates)
    candidate_levels = materialize(prefilter_by_keys(levels, changed_ids, ["id"]))

    writes = materialize(
        _trigger_writes(
            _lookup_group_keys(images, candidate_salaries, candidate_levels)
        )
    )
    has_group_key = has_non_null_keys(GROUP_KEY)
    latest_writes = materialize(
        get_latest_by_key(writes.filter(has_group_key), GROUP_KEY, F.struct(*_WRITE))
    )
    versions = materialize(
        union_by_name(
            [
                build_record_versions(candidate_salaries, salary_changes),
                candidate_salaries.filter("id IS NULL"),
            ]
        ).select("id", *COHORT_KEY, SALARY, "from_seq", "to_seq")
    )
    initial_means = materialize(mean_salaries(salaries, levels))

    upserts = union_by_name([latest_writes, writes.filter(~has_group_key)]).filter(
        "NOT removes"
    )
    level_events = images.filter("level_event IS NOT NULL")
    salary_writes = latest_writes.filter("NOT removes AND feed = 'salary'")
    cohorts = _cohorts_for_level_writes(
        upserts.filter("feed = 'level'"), candidate_salaries
    )
    written_means = union_by_name(
        [
            _group_means(
                salary_writes, initial_means, versions, candidate_levels, level_events
            ),
            _cohort_means(
                cohorts,
                union_by_name([versions, unchanged_salaries]),
                levels,
                level_events,
            ),
        ]
    )
    unchanged_means = initial_means.join(latest_writes, list(GROUP_KEY), "anti")
    return union_by_name(
        [
            unchanged_means.withColumn("written_by", F.lit("rebuild")),
            upserts.join(written_means, _WRITE, "left"),
        ]
    ).select(*GROUP_KEY, SALARY, "written_by", "seq")


def _salary_change_images(changes: DataFrame) -> DataFrame:
    old_cohort, new_cohort = (
        f"struct({', '.join(f'{row}.{name}' for name in COHORT_KEY)})"
        for row in ("old_row", "new_row")
    )
    images = changes.selectExpr(
        "seq",
        "op",
        "old_id <=> new_id AS keeps_id",
        f"stack(2, false, old_id, {old_cohort}, true, new_id, {new_cohort}) AS (is_new, id, cohort)",
    )
    return _images_to_events(images, "salary", "cohort", tie_order=0)


def _level_change_images(changes: DataFrame) -> DataFrame:
    images = changes.selectExpr(
        "seq",
        "op",
        "old_id <=> new_id AS keeps_id",
        "old_level != new_level AS alters_level",
        "stack(2, false, old_id, old_level, true, new_id, new_level) AS (is_new, id, level)",
    )
    return _images_to_events(images, "level", "level", tie_order=1)


def _images_to_events(
    images: DataFrame, feed: str, value: str, tie_order: int
) -> DataFrame:
    """Add ``tick``, the commit order across both feeds, and the id's state after each row image."""
    fires_trigger = F.expr("op = 'update' OR op = if(is_new, 'insert', 'delete')")
    relevant_images = images.withColumn("fires", fires_trigger).filter(
        "fires OR id IS NOT NULL"
    )
    return relevant_images.distinct().selectExpr(
        "*",
        f"'{feed}' AS feed",
        f"CAST(seq AS DECIMAL(19, 0)) * 2 + {tie_order} AS tick",
        f"if(id IS NOT NULL AND (is_new OR NOT keeps_id),"
        f" struct(if(is_new, {value}, NULL) AS value), NULL) AS {feed}_event",
    )


def _lookup_group_keys(
    images: DataFrame, salaries: DataFrame, levels: DataFrame
) -> DataFrame:
    """Complete each row image's group key with an as-of lookup of its id in the other table."""
    initial_rows = union_by_name(
        [salaries.select("id", F.struct(*COHORT_KEY).alias("cohort")), levels]
    )
    initial_keys = initial_rows.filter("id IS NOT NULL").groupBy("id")
    initial_keys = initial_keys.agg(
        F.min("cohort").alias("first_cohort"), F.min("level").alias("first_level")
    )
    timeline = union_by_name(
        [
            images,
            materialize(initial_keys).withColumn(
                "tick", F.expr(str(_BEFORE_ALL_TICKS))
            ),
        ]
    )
    state_columns = ("salary_event", "level_event", "first_cohort", "first_level")
    with_events = last_before(
        timeline, ["id"], "tick", **{name: F.col(name) for name in state_columns}
    )
    return with_events.filter("feed IS NOT NULL").withColumns(
        {
            column: F.expr(
                f"""CASE WHEN feed = '{feed}' THEN {column}
                         WHEN {feed}_event IS NULL THEN first_{column} ELSE {feed}_event.value END"""
            )
            for feed, column in (("salary", "cohort"), ("level", "level"))
        }
    )


def _trigger_writes(images: DataFrame) -> DataFrame:
    """Return the group keys that each trigger call upserts or deletes (flagged by ``removes``)."""
    # Only a level update that changes the id needs the lookup result of its other row image.
    is_level_id_change = F.expr("feed = 'level' AND op = 'update' AND NOT keeps_id")
    new_id_has_salary = F.expr("bool_or(is_new AND cohort IS NOT NULL)").over(
        Window.partitionBy("tick")
    )
    level_id_changes = images.filter(is_level_id_change).withColumn(
        "has_salary", new_id_has_salary
    )
    triggering_images = (
        union_by_name(
            [
                level_id_changes,
                images.filter(~is_level_id_change).withColumn(
                    "has_salary", F.expr("cohort IS NOT NULL")
                ),
            ]
        )
        .filter("fires")
        .filter(
            "feed = 'salary' OR op = 'delete' OR has_salary AND (op = 'insert' OR alters_level)"
        )
    )
    # Once the old id's level row is gone, the lookup finds no cohort to recompute the deleted key.
    writes_expr = """inline(if(
        feed = 'salary' OR is_new OR keeps_id AND cohort IS NOT NULL,
        array(struct(false AS removes, cohort AS key)),
        array(struct(true AS removes, cohort AS key), struct(false AS removes, NULL AS key))))"""
    # A changed id has one salary row; only an unchanged id can have several.
    unchanged_id = F.expr(
        "if(key IS NOT NULL AND salary_event IS NULL, id, NULL) AS unchanged_id"
    )
    return triggering_images.selectExpr(
        "*", writes_expr, "feed || '_' || op AS written_by"
    ).select(
        "key.*", "level", "seq", *_WRITE, "removes", "feed", "written_by", unchanged_id
    )


def _group_means(
    writes: DataFrame,
    initial_means: DataFrame,
    versions: DataFrame,
    levels: DataFrame,
    level_events: DataFrame,
) -> DataFrame:
    """Compute the mean for each key's single write from initial totals plus changed ids' deltas.

    Each salary version joins to at most one write for each level that its id ever has.
    """
    event_levels = level_events.selectExpr(
        "id", "level_event.value AS level", "0 AS copies"
    )
    id_levels = union_by_name(
        [levels.selectExpr("id", "level", "1 AS copies"), event_levels]
    )
    id_levels = id_levels.filter(has_non_null_keys(["id", "level"])).groupBy(
        "id", "level"
    )
    id_levels = id_levels.agg(F.sum("copies").alias("copies"))
    writes = writes.select(*GROUP_KEY, "seq", *_WRITE)
    valid_expr = "(from_seq IS NULL OR from_seq <= seq) AND (to_seq IS NULL OR to_seq > seq) AS valid"
    members = (
        spread_join(
            spread_join(versions, id_levels.hint("merge"), ["id"]), writes, GROUP_KEY
        )
        .selectExpr(
            "id",
            "level",
            SALARY,
            "copies",
            *_WRITE,
            valid_expr,
            "from_seq IS NULL AS opens",
        )
        .filter("valid OR opens AND copies > 0")
    )
    # Shift events back by one tick so that a write also sees the level event at its own tick.
    shifted_events = level_events.selectExpr("id", "tick - 1 AS tick", "level_event")
    timeline = materialize(union_by_name([members, shifted_events]))
    with_events = last_before(
        timeline, ["id"], "tick", level_event=F.col("level_event")
    )

    current_weight = "if(level_event IS NULL, copies, int(level_event.value <=> level))"
    weight_delta = F.expr(f"if(valid, {current_weight}, 0) - if(opens, copies, 0)")
    deltas = with_events.withColumn("copies", weight_delta).filter("copies != 0")
    initial_totals = initial_means.join(writes, list(GROUP_KEY)).select(
        *_WRITE, *TOTAL_COLUMNS
    )
    totals = (
        union_by_name([initial_totals, group_totals(deltas, _WRITE)])
        .groupBy(*_WRITE)
        .agg(*sum_totals())
    )
    return with_mean(totals).select(*_WRITE, SALARY)


def _cohorts_for_level_writes(writes: DataFrame, salaries: DataFrame) -> DataFrame:
    """Join each level write to its id's cohorts, with the id's row count in each as ``times``."""
    salary_rows = salaries.withColumnRenamed("id", "unchanged_id")
    cohorts = keep_by_key(salary_rows, writes, ["unchanged_id"]).groupBy(
        "unchanged_id", *COHORT_KEY
    )
    cohort_counts = cohorts.agg(F.count("*").alias("times"))
    unchanged_id_writes = spread_join(
        writes.drop(*COHORT_KEY), cohort_counts, ["unchanged_id"]
    )
    changed_id_writes = writes.filter("unchanged_id IS NULL").withColumn(
        "times", F.lit(1)
    )
    write_cohorts = union_by_name([unchanged_id_writes, changed_id_writes]).filter(
        has_non_null_keys(COHORT_KEY)
    )
    return materialize(write_cohorts.select(*_WRITE, *GROUP_KEY, "seq", "times"))


def _cohort_means(
    cohorts: DataFrame, versions: DataFrame, levels: DataFrame, level_events: DataFrame
) -> DataFrame:
    """Compute each level write's mean from running totals, avoiding a join to every cohort member.

    Every member is counted once under a null level. A member with duplicate rows for the written
    level is counted once more per duplicate, until its first level change.
    """
    first_level_changes = level_events.groupBy("id").agg(
        F.min("seq").alias("relevelled")
    )
    duplicate_levels = (
        level_counts(levels)
        .filter("copies > 1")
        .join(first_level_changes.hint("merge"), "id", "left")
    )
    duplicate_levels = materialize(duplicate_levels)
    members = prefilter_by_keys(
        versions, cohorts.select(*COHORT_KEY).distinct(), COHORT_KEY
    )
    extra_copies = (
        spread_join(
            prefilter_by_keys(members, duplicate_levels, ["id"]),
            duplicate_levels.hint("merge"),
            ["id"],
        )
        .withColumns(
            {"copies": F.col("copies") - 1, "to_seq": F.least("to_seq", "relevelled")}
        )
        .filter("(from_seq >= to_seq) IS NOT TRUE")
    )
    deltas = version_deltas(
        union_by_name([members.withColumn("copies", F.lit(1)), extra_copies]), GROUP_KEY
    )
    timeline = union_by_name(
        [deltas, cohorts.drop("level"), cohorts.filter("level IS NOT NULL")]
    )
    running_totals = running_sums(
        materialize(timeline), GROUP_KEY, "seq", TOTAL_COLUMNS
    ).filter("tick IS NOT NULL")
    weighted_totals = running_totals.withColumns(
        {name: F.col(name) * F.col("times") for name in TOTAL_COLUMNS}
    )
    return with_mean(weighted_totals.groupBy(*_WRITE).agg(*sum_totals())).select(
        *_WRITE, SALARY
    )
