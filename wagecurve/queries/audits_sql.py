"""DuckDB reference SQL for the queries in ``audits``."""

from wagecurve.queries.changes_sql import VERSIONS_CTE
from wagecurve.queries.shared_sql import (
    GROUP,
    MEANS_CTE,
    VALUE_NAMES,
    changed_means_cte,
    values_differ,
)

JOIN_COVERAGE_AUDIT = """
WITH counts AS (
    SELECT id, coalesce(paid, 0) AS n_salary_rows, coalesce(listed, 0) AS n_level_rows,
           coalesce(kinds, 0) AS n_levels
    FROM (SELECT id, count(*) AS paid FROM salaries GROUP BY id)
    FULL JOIN (SELECT id, count(*) AS listed, count(DISTINCT level) AS kinds
               FROM experience_levels GROUP BY id) USING (id))
SELECT id,
       CASE WHEN n_salary_rows = 0 THEN 'no_salary'
            WHEN n_levels = 0 THEN 'no_level'
            WHEN n_levels > 1 THEN 'conflicting_levels'
            WHEN n_salary_rows * n_level_rows > 1 THEN 'repeated' END AS issue,
       n_salary_rows, n_level_rows, n_levels
FROM counts WHERE id IS NOT NULL AND issue IS NOT NULL
"""

BUILD_SALARIES_CORRECT = """
SELECT * FROM (SELECT *, count(*) AS n_copies FROM salaries WHERE id IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY id) = 1
"""

_PRIOR_VERSION = "SELECT 1 FROM versions WHERE to_seq = feed.seq"
_MATCHES_OLD_ROW = " AND ".join(
    f"{name} IS NOT DISTINCT FROM old_row.{name}" for name in VALUE_NAMES
)

CHANGE_FEED_AUDIT = f"""
WITH {VERSIONS_CTE},
issues AS (
    SELECT seq, op, old_id, new_id,
           CASE WHEN old_id IS NULL AND new_id IS NULL THEN 'no_id'
                WHEN old_id IS NOT NULL AND NOT EXISTS ({_PRIOR_VERSION} AND id = old_id) THEN 'missing_row'
                WHEN old_id IS NOT NULL AND NOT EXISTS ({_PRIOR_VERSION} AND id = old_id AND {_MATCHES_OLD_ROW})
                    THEN 'stale_old_row'
                WHEN new_id IS DISTINCT FROM old_id AND EXISTS ({_PRIOR_VERSION} AND id = new_id)
                    THEN 'overwrites_row' END AS issue
    FROM feed)
SELECT * FROM issues WHERE issue IS NOT NULL
"""

STALE_MEANS_AUDIT = f"""
WITH {MEANS_CTE}, {changed_means_cte()}
SELECT {GROUP},
       CASE WHEN means.n_rows IS NULL THEN 'missing'
            WHEN new_means.n_rows IS NULL THEN 'obsolete'
            WHEN {values_differ("means.salary_in_usd", "new_means.salary_in_usd", "1e-9")}
                THEN 'stale' END AS issue,
       means.salary_in_usd AS stored_mean, new_means.salary_in_usd AS true_mean
FROM means FULL JOIN new_means USING ({GROUP})
WHERE issue IS NOT NULL
"""

LEVELS_TO_REATTACH = f"""
WITH RECURSIVE {changed_means_cte()},
known AS (SELECT DISTINCT * FROM new_levels WHERE level IS NOT NULL),
moves AS (
    SELECT DISTINCT seq, old_id, new_id FROM salary_changes WHERE old_id IS DISTINCT FROM new_id),
touches AS (SELECT unnest([old_id, new_id]) AS id, seq FROM moves),
trails AS (
    SELECT new_id AS final_id, old_id AS id, seq FROM moves
    WHERE old_id IS NOT NULL AND seq = (SELECT max(seq) FROM touches WHERE id = new_id)
    UNION ALL
    SELECT final_id, old_id, moves.seq FROM trails JOIN moves ON new_id = trails.id
    WHERE old_id IS NOT NULL AND moves.seq = (
        SELECT max(seq) FROM touches WHERE touches.id = trails.id AND touches.seq < trails.seq)),
owned AS (
    SELECT final_id, arg_min(id, seq) AS id FROM trails GROUP BY final_id
    INTERSECT
    SELECT final_id, id FROM trails WHERE seq = (SELECT max(seq) FROM moves WHERE old_id = id))
SELECT id, final_id, level FROM known JOIN owned USING (id) ANTI JOIN new_salaries USING (id)
WHERE NOT EXISTS (FROM known AS other WHERE other.id = final_id)
"""
