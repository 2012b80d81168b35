"""Reference SQL (DuckDB dialect) for the snapshot jobs.

Each constant states, over tables registered as views under their own names,
what the job of the same name returns. Tests run them next to the Spark jobs
and compare the rows.
"""


def percent_sql(done: str, total: str) -> str:
    """done / total * 100 rounded to one decimal, half to even on the exact double."""
    x = f"(CAST({done} AS DOUBLE) / CAST({total} AS DOUBLE) * 100.0)"
    y = f"({x} * 8.0 + {x} * 2.0)"
    err = f"({x} * 2.0 - ({y} - {x} * 8.0))"
    k = f"floor({y})"
    frac = f"({y} - {k})"
    up = f"({frac} > 0.5 OR ({frac} = 0.5 AND ({err} > 0 OR ({err} = 0 AND CAST({k} AS BIGINT) % 2 = 1))))"
    return f"(CASE WHEN {total} > 0 THEN ({k} + CASE WHEN {up} THEN 1.0 ELSE 0.0 END) / 10.0 ELSE 0.0 END)"


def _first(table: str, tie_columns: list[str]) -> str:
    ties = "".join(f", {c} IS NULL, {c}" for c in tie_columns)
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY owner_id, id "
        f"ORDER BY ordering, title IS NULL, title{ties}, description NULLS FIRST) AS rn FROM {table}) WHERE rn = 1"
    )


PLAN_CTES = f"""
st AS ({_first('plan_stages', [])}),
rp AS ({_first('plan_repositories', ['stage_id'])}),
tk AS ({_first('plan_tasks', ['repository_id'])}),
status AS (
  SELECT t.owner_id, s.id AS stage_id, s.title AS stage_title, s.ordering AS stage_order,
         r.id AS repo_id, r.title AS repo_title, r.ordering AS repo_order,
         t.id AS task_id, t.title AS task_title, t.ordering AS task_order,
         coalesce(p.completed, false) AS completed, p.link
  FROM tk t
  JOIN rp r ON r.owner_id = t.owner_id AND r.id = t.repository_id
  JOIN st s ON s.owner_id = r.owner_id AND s.id = r.stage_id
  LEFT JOIN task_progress p ON p.owner_id = t.owner_id AND p.task_id = t.id
),
repo_m AS (
  SELECT owner_id, repo_id, any_value(stage_id) AS stage_id, any_value(stage_order) AS stage_order,
         any_value(repo_order) AS repo_order,
         CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed, CAST(count(*) AS BIGINT) AS total
  FROM status GROUP BY owner_id, repo_id
),
stage_m AS (
  SELECT owner_id, stage_id, any_value(stage_order) AS stage_order,
         CAST(sum(completed) AS BIGINT) AS completed, CAST(sum(total) AS BIGINT) AS total
  FROM repo_m GROUP BY owner_id, stage_id
),
overall AS (
  SELECT o.owner_id, CAST(coalesce(sum(s.completed), 0) AS BIGINT) AS completed,
         CAST(coalesce(sum(s.total), 0) AS BIGINT) AS total
  FROM plan_owners o LEFT JOIN stage_m s ON s.owner_id = o.owner_id GROUP BY o.owner_id
),
gated AS (
  SELECT *, row_number() OVER w AS position,
         completed OR coalesce(bool_and(completed) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS enabled
  FROM status WINDOW w AS (PARTITION BY owner_id, repo_id ORDER BY task_order, task_id)
),
stage_g AS (
  SELECT *, total > 0 AND completed = total AS is_complete,
         coalesce(bool_and(total > 0 AND completed = total) OVER (PARTITION BY owner_id ORDER BY stage_order, stage_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS reachable,
         row_number() OVER (PARTITION BY owner_id ORDER BY stage_order, stage_id) AS stage_pos
  FROM stage_m
),
repo_g AS (
  SELECT *, total > 0 AND completed = total AS is_complete,
         coalesce(lag(total > 0 AND completed = total) OVER w, true) AS unlocked,
         coalesce(bool_and(total > 0 AND completed = total) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS unlocked_all
  FROM repo_m WINDOW w AS (PARTITION BY owner_id, stage_id ORDER BY repo_order, repo_id)
),
tk_done AS (
  SELECT t.owner_id, t.id, t.repository_id, t.ordering, coalesce(p.completed, false) AS completed
  FROM tk t LEFT JOIN task_progress p ON p.owner_id = t.owner_id AND p.task_id = t.id
)
"""


def _with(body: str) -> str:
    return f"WITH {PLAN_CTES.strip()}\n{body.strip()}\n"


TASK_STATUS_SQL = _with("SELECT * FROM status")

REPO_PROGRESS_SQL = _with(
    f"SELECT owner_id, stage_id, repo_id, completed, total, {percent_sql('completed', 'total')} AS percent, "
    "total > 0 AND completed = total AS is_complete FROM repo_m"
)

STAGE_PROGRESS_SQL = _with(
    f"SELECT owner_id, stage_id, completed, total, {percent_sql('completed', 'total')} AS percent, "
    "total > 0 AND completed = total AS is_complete FROM stage_m"
)

OVERALL_PROGRESS_SQL = _with(f"SELECT owner_id, completed, total, {percent_sql('completed', 'total')} AS percent FROM overall")

PROGRESS_ROLLUP_SQL = _with(
    f"""
SELECT 'repository' AS level, owner_id, stage_id, repo_id, completed, total, {percent_sql('completed', 'total')} AS percent FROM repo_m
UNION ALL
SELECT 'stage', owner_id, stage_id, NULL, completed, total, {percent_sql('completed', 'total')} FROM stage_m
UNION ALL
SELECT 'owner', owner_id, NULL, NULL, completed, total, {percent_sql('completed', 'total')} FROM overall
"""
)

TASK_GATES_SQL = _with("SELECT owner_id, task_id, repo_id, CAST(position AS INTEGER) AS position, completed, enabled FROM gated")

BLOCKING_COUNTS_SQL = _with(
    """
SELECT a.owner_id, a.id AS task_id,
       CAST((SELECT count(*) FROM tk_done b WHERE b.owner_id = a.owner_id AND b.repository_id = a.repository_id
             AND b.ordering < a.ordering AND NOT b.completed) AS BIGINT) AS blockers
FROM tk_done a
"""
)

ACTIONABLE_TASKS_SQL = _with("SELECT owner_id, repo_id, task_id FROM gated WHERE enabled AND NOT completed")

ORDERED_TASKS_SQL = _with(
    """
SELECT owner_id, task_id, row_number() OVER (PARTITION BY owner_id
  ORDER BY stage_order, stage_id, repo_order, repo_id, task_order, task_id) AS position
FROM status
"""
)

REPO_GATES_SQL = _with("SELECT owner_id, stage_id, repo_id, is_complete, unlocked FROM repo_g")

STAGE_GATES_SQL = _with("SELECT owner_id, stage_id, is_complete, reachable FROM stage_g")

_RESOLVED = """
resolved AS (
  SELECT f.owner_id,
         coalesce(sel.repo_id, f.first_repo) AS repo_id,
         sel.repo_id IS NULL AS fell_back
  FROM (SELECT owner_id, arg_min(repo_id, (stage_order, stage_id, repo_order, repo_id)) AS first_repo
        FROM repo_m GROUP BY owner_id) f
  JOIN plan_owners o ON o.owner_id = f.owner_id
  LEFT JOIN (
    SELECT s.owner_id, s.repo_id FROM repo_selections s
    JOIN repo_m r ON r.owner_id = s.owner_id AND r.repo_id = s.repo_id
    JOIN stage_g g ON g.owner_id = r.owner_id AND g.stage_id = r.stage_id AND g.reachable
  ) sel ON sel.owner_id = f.owner_id
)
"""

RESOLVE_SELECTIONS_SQL = f"WITH {PLAN_CTES.strip()},\n{_RESOLVED.strip()}\nSELECT * FROM resolved\n"


def _label(value: str) -> str:
    return f"printf('%.1f%%', {value})"


SELECTION_CARDS_SQL = f"""WITH {PLAN_CTES.strip()},
{_RESOLVED.strip()},
titled AS (SELECT DISTINCT owner_id, repo_id, repo_title, stage_title FROM status)
SELECT v.owner_id, v.repo_id, t.repo_title,
       {_label(percent_sql('r.completed', 'r.total'))} AS repo_label,
       CAST(r.completed AS VARCHAR) || '/' || CAST(r.total AS VARCHAR) AS repo_count,
       r.stage_id, t.stage_title,
       {_label(percent_sql('s.completed', 's.total'))} AS stage_label,
       CAST(s.completed AS VARCHAR) || '/' || CAST(s.total AS VARCHAR) AS stage_count
FROM resolved v
JOIN repo_m r ON r.owner_id = v.owner_id AND r.repo_id = v.repo_id
JOIN stage_m s ON s.owner_id = r.owner_id AND s.stage_id = r.stage_id
JOIN titled t ON t.owner_id = v.owner_id AND t.repo_id = v.repo_id
"""

LINKS_BY_STAGE_SQL = _with(
    """
, linked AS (SELECT * FROM status WHERE link IS NOT NULL AND link <> ''),
grp AS (
  SELECT owner_id, stage_title,
         row_number() OVER (PARTITION BY owner_id ORDER BY first_order) AS group_pos
  FROM (SELECT owner_id, stage_title,
               min((stage_order, stage_id, repo_order, repo_id, task_order, task_id)) AS first_order
        FROM linked GROUP BY owner_id, stage_title)
)
SELECT l.owner_id, l.stage_title, CAST(g.group_pos AS INTEGER) AS group_pos,
       CAST(row_number() OVER (PARTITION BY l.owner_id, l.stage_title
            ORDER BY l.stage_order, l.stage_id, l.repo_order, l.repo_id, l.task_order, l.task_id) AS INTEGER) AS entry_pos,
       l.repo_title, l.task_title, l.link
FROM linked l JOIN grp g ON g.owner_id = l.owner_id AND g.stage_title IS NOT DISTINCT FROM l.stage_title
"""
)

OWNER_DASHBOARD_SQL = _with(
    f"""
SELECT o.owner_id, {percent_sql('o.completed', 'o.total')} AS overall_percent,
       CAST(coalesce(s.stages, 0) AS BIGINT) AS stages,
       CAST(coalesce(s.stages_complete, 0) AS BIGINT) AS stages_complete,
       CAST(coalesce(s.stages_reachable, 0) AS BIGINT) AS stages_reachable,
       CAST(coalesce(r.repos, 0) AS BIGINT) AS repos,
       CAST(coalesce(r.repos_unlocked, 0) AS BIGINT) AS repos_unlocked,
       CAST(coalesce(a.actionable, 0) AS BIGINT) AS actionable
FROM overall o
LEFT JOIN (SELECT owner_id, count(*) AS stages, count(*) FILTER (WHERE is_complete) AS stages_complete,
                  count(*) FILTER (WHERE reachable) AS stages_reachable FROM stage_g GROUP BY owner_id) s ON s.owner_id = o.owner_id
LEFT JOIN (SELECT owner_id, count(*) AS repos, count(*) FILTER (WHERE unlocked) AS repos_unlocked
           FROM repo_g GROUP BY owner_id) r ON r.owner_id = o.owner_id
LEFT JOIN (SELECT owner_id, count(*) FILTER (WHERE enabled AND NOT completed) AS actionable
           FROM gated GROUP BY owner_id) a ON a.owner_id = o.owner_id
"""
)

NEXT_TASK_PER_OWNER_SQL = _with(
    """
SELECT owner_id, stage_id, repo_id, task_id FROM (
  SELECT g.*, row_number() OVER (PARTITION BY g.owner_id
         ORDER BY g.stage_order, g.stage_id, g.repo_order, g.repo_id, g.task_order, g.task_id) AS rn
  FROM gated g
  JOIN stage_g s ON s.owner_id = g.owner_id AND s.stage_id = g.stage_id AND s.reachable
  WHERE g.enabled AND NOT g.completed AND g.owner_id IN (SELECT owner_id FROM plan_owners)
) WHERE rn = 1
"""
)

PROGRESS_DISTRIBUTION_SQL = _with(
    f"""
, pct AS (SELECT {percent_sql('completed', 'total')} AS percent, total FROM overall)
SELECT CAST(b.bucket AS INTEGER) AS bucket,
       CAST(count(p.percent) AS BIGINT) AS owners,
       CAST(count(p.percent) FILTER (WHERE p.total = 0) AS BIGINT) AS empty_owners
FROM range(0, 101, 10) b(bucket)
LEFT JOIN pct p ON least(floor(p.percent / 10) * 10, 100) = b.bucket
GROUP BY b.bucket
"""
)

TOP_OWNERS_BY_COMPLETION_SQL = _with(
    """
SELECT CAST(rank AS INTEGER) AS rank, owner_id, completed, total FROM (
  SELECT owner_id, completed, total, row_number() OVER (ORDER BY completed DESC, owner_id ASC) AS rank FROM overall
) WHERE rank <= 100
"""
)

TASK_COMPLETION_RATES_SQL = _with(
    """
SELECT task_id, CAST(count(*) AS BIGINT) AS owners, CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed_owners,
       count(*) FILTER (WHERE completed) / count(*) AS rate
FROM status GROUP BY task_id
"""
)

STAGE_COMPLETION_FUNNEL_SQL = _with(
    """
SELECT CAST(stage_pos AS INTEGER) AS stage_pos, CAST(count(*) AS BIGINT) AS owners,
       CAST(count(*) FILTER (WHERE reachable) AS BIGINT) AS reached,
       CAST(count(*) FILTER (WHERE is_complete) AS BIGINT) AS completed
FROM stage_g GROUP BY stage_pos
"""
)

OUT_OF_ORDER_COMPLETIONS_SQL = _with(
    """
SELECT owner_id, repo_id, task_id, CAST(incomplete_before AS BIGINT) AS incomplete_before FROM (
  SELECT *, coalesce(count(*) FILTER (WHERE NOT completed) OVER (PARTITION BY owner_id, repo_id ORDER BY task_order, task_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS incomplete_before
  FROM status
) WHERE completed AND incomplete_before > 0
"""
)

REPO_GATE_DIVERGENCE_SQL = _with(
    "SELECT owner_id, stage_id, repo_id, unlocked AS unlocked_previous, unlocked_all FROM repo_g WHERE unlocked <> unlocked_all"
)

TIED_ORDERING_AUDIT_SQL = _with(
    """
SELECT a.owner_id, a.repository_id, a.id AS task_id, a.ordering,
       a.completed OR NOT EXISTS (SELECT 1 FROM tk_done b WHERE b.owner_id = a.owner_id AND b.repository_id = a.repository_id
                                  AND (b.ordering < a.ordering OR (b.ordering = a.ordering AND b.id < a.id)) AND NOT b.completed) AS enabled,
       NOT EXISTS (SELECT 1 FROM tk_done b WHERE b.owner_id = a.owner_id AND b.repository_id = a.repository_id
                   AND b.ordering < a.ordering AND NOT b.completed) AS writable
FROM tk_done a
WHERE EXISTS (SELECT 1 FROM tk_done b WHERE b.owner_id = a.owner_id AND b.repository_id = a.repository_id
              AND b.ordering = a.ordering AND b.id <> a.id)
"""
)
