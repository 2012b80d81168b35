"""Reference SQL (DuckDB dialect) for catalog jobs whose result SQL states directly."""

BACKFILL_MISSING_PROGRESS_SQL = """
SELECT owner_id, task_id, completed, completed_at, link FROM task_progress
UNION ALL
SELECT DISTINCT t.owner_id, t.id, false, CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR)
FROM plan_tasks t
WHERE t.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM task_progress p WHERE p.owner_id = t.owner_id AND p.task_id = t.id)
"""
