"""DuckDB reference SQL for the queries in ``changes``."""

from wagecurve.queries.shared_sql import (
    COHORT_COLUMNS,
    GROUP,
    HAS_COHORT_KEY,
    MEANS_CTE,
    NEW_VALUES,
    changed_means_cte,
    values_differ,
)

_AFFECTED_GROUPS_CTE = f"""
images AS (
    SELECT old_id AS id, unnest(old_row) FROM salary_changes
    UNION ALL SELECT new_id, unnest(new_row) FROM salary_changes),
named AS (
    SELECT DISTINCT {GROUP} FROM images JOIN experience_levels USING (id)
    WHERE {HAS_COHORT_KEY} AND level IS NOT NULL)"""

VERSIONS_CTE = f"""
feed AS (SELECT DISTINCT * FROM salary_changes),
touches AS (SELECT unnest([old_id, new_id]) AS touched_id, seq, changed_at FROM feed),
opened AS (
    SELECT *, NULL::BIGINT AS from_seq, NULL AS valid_from FROM salaries
    UNION ALL SELECT new_id, {NEW_VALUES}, seq, changed_at FROM feed),
versions AS (
    SELECT *, (SELECT min(seq) FROM touches
               WHERE touched_id = id AND (from_seq IS NULL OR seq > from_seq)) AS to_seq
    FROM opened WHERE id IS NOT NULL)"""


def _snapshots_sql(table: str, feed: str, value_columns: str) -> str:
    """Build a query for the full table snapshot after each delivery ``step``."""
    return f"""
    WITH feed AS (SELECT DISTINCT * FROM {feed}),
    latest AS (
        SELECT step, id, max(seq) AS seq
        FROM (SELECT unnest([old_id, new_id]) AS id, seq, batch_no FROM feed)
        JOIN steps ON batch_no <= delivery GROUP BY step, id)
    SELECT * FROM (SELECT step, {table}.* FROM {table}, steps) ANTI JOIN latest USING (step, id)
    UNION ALL
    SELECT step, id, {value_columns} FROM feed JOIN latest ON new_id = id AND feed.seq = latest.seq"""


EFFECTIVE_LEVEL_CHANGES = """
SELECT DISTINCT seq, op, old_id, new_id, old_level, new_level,
       (SELECT count(*) FROM salaries WHERE id = old_id)
       + (SELECT count(*) FROM salaries WHERE id = new_id AND new_id IS DISTINCT FROM old_id)
       AS n_salary_rows
FROM level_changes
WHERE (old_id IS DISTINCT FROM new_id OR old_level IS DISTINCT FROM new_level)
  AND (old_id IN (SELECT id FROM salaries) OR new_id IN (SELECT id FROM salaries))
"""

SALARY_CHANGE_LEVELS = """
WITH listed AS (
    SELECT id, min(level) AS level, count(DISTINCT level) AS n FROM experience_levels GROUP BY id)
SELECT DISTINCT seq, op, old_id, new_id, was.level AS old_level, now.level AS new_level,
       coalesce(was.n > 1 OR now.n > 1, false) AS ambiguous
FROM salary_changes
LEFT JOIN listed AS was ON was.id = old_id
LEFT JOIN listed AS now ON now.id = new_id
"""

CHANGED_GROUP_MEMBERS = f"""
WITH {MEANS_CTE}, {_AFFECTED_GROUPS_CTE}
SELECT id, {GROUP}, salary_in_usd FROM pairs SEMI JOIN named USING ({GROUP})
"""

MEANS_FOR_CHANGED_KEYS = f"""
WITH {changed_means_cte(level_condition="false")}, {_AFFECTED_GROUPS_CTE}
SELECT {GROUP}, coalesce(n_rows, 0) AS n_rows, salary_in_usd
FROM named LEFT JOIN new_means USING ({GROUP})
"""

LEVEL_CHANGE_COHORT_MEANS = f"""
WITH members AS (
    SELECT id, {COHORT_COLUMNS}, count(*) OVER cohort AS n_rows,
           avg(salary_in_usd) OVER cohort AS cohort_mean
    FROM salaries WHERE {HAS_COHORT_KEY} WINDOW cohort AS (PARTITION BY {COHORT_COLUMNS}))
SELECT DISTINCT seq, {COHORT_COLUMNS}, id, if(new_id IS NULL, old_level, new_level) AS level,
       n_rows, cohort_mean
FROM level_changes JOIN members ON id = coalesce(new_id, old_id)
"""

_BEFORE_CUTOFF = "changed_at < TIMESTAMPTZ '2026-11-01 00:00:00+00'"

MEANS_AS_OF = f"""
WITH {changed_means_cte(_BEFORE_CUTOFF, _BEFORE_CUTOFF)}
SELECT {GROUP}, n_salaries, salary_in_usd FROM new_means
"""

MEAN_CHANGES_BY_DELIVERY = f"""
WITH steps AS (
    SELECT row_number() OVER (ORDER BY batch_no NULLS FIRST) AS step, batch_no AS delivery
    FROM (SELECT batch_no FROM salary_changes UNION SELECT batch_no FROM level_changes
          UNION SELECT NULL)),
means AS (
    SELECT step, {GROUP}, avg(salary_in_usd) AS mean
    FROM ({_snapshots_sql("salaries", "salary_changes", NEW_VALUES)})
    JOIN ({_snapshots_sql("experience_levels", "level_changes", "new_level")}) USING (step, id)
    WHERE {HAS_COHORT_KEY} AND level IS NOT NULL GROUP BY step, {GROUP})
SELECT delivery AS batch_no, {GROUP},
       CASE WHEN existed IS NULL THEN 'added'
            WHEN remains IS NULL THEN 'removed'
            WHEN {values_differ("old_mean", "new_mean", "1e-9")} THEN 'changed' END AS change_type,
       old_mean, new_mean
FROM (SELECT step + 1 AS step, {GROUP}, mean AS old_mean, true AS existed FROM means)
FULL JOIN (SELECT step, {GROUP}, mean AS new_mean, true AS remains FROM means) USING (step, {GROUP})
JOIN steps USING (step)
WHERE delivery IS NOT NULL AND change_type IS NOT NULL
"""

MEAN_AFTER_EACH_CHANGE = f"""
WITH {VERSIONS_CTE},
members AS (
    SELECT {GROUP}, salary_in_usd, from_seq, to_seq FROM versions JOIN experience_levels USING (id)
    WHERE {HAS_COHORT_KEY} AND level IS NOT NULL),
touched AS (SELECT DISTINCT {GROUP}, unnest([from_seq, to_seq]) AS seq FROM members),
states AS (
    SELECT *, coalesce(from_seq <= seq, true) AND coalesce(to_seq > seq, true) AS present
    FROM touched JOIN members USING ({GROUP}) WHERE seq IS NOT NULL)
SELECT seq, {GROUP}, count(*) FILTER (present) AS n_rows,
       avg(salary_in_usd) FILTER (present) AS salary_in_usd
FROM states GROUP BY seq, {GROUP}
"""

SALARY_VERSIONS = f"""
WITH {VERSIONS_CTE}
SELECT id, {COHORT_COLUMNS}, salary_in_usd, from_seq, to_seq, valid_from, changed_at AS valid_to
FROM versions LEFT JOIN feed ON seq = to_seq
"""

RENUMBERED_ID_LINEAGE = """
WITH RECURSIVE moves AS (
    SELECT DISTINCT seq, old_id, new_id FROM salary_changes
    WHERE old_id IS NOT NULL AND old_id IS DISTINCT FROM new_id),
links AS (
    SELECT *, (SELECT min(later.seq) FROM moves AS later
               WHERE later.old_id = moves.new_id AND later.seq > moves.seq) AS next_seq
    FROM moves),
chains AS (
    SELECT seq, old_id, new_id, new_id AS final_id, 1::BIGINT AS hops, false AS deleted, next_seq
    FROM links WHERE new_id IS NOT NULL
    UNION ALL
    SELECT chains.seq, chains.old_id, chains.new_id, coalesce(links.new_id, final_id),
           hops + (links.new_id IS NOT NULL)::BIGINT, links.new_id IS NULL, links.next_seq
    FROM chains JOIN links ON links.seq = chains.next_seq)
SELECT * EXCLUDE (next_seq) FROM chains WHERE next_seq IS NULL
"""
