"""Reference SQL (DuckDB dialect) for command-log jobs whose result SQL states directly."""

# The blank class of link presence: ASCII controls 9-13 and 28-31, NEXT LINE
# and every Unicode separator.
_BLANK = r"\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}"

DEDUPE_COMMAND_LOG_SQL = "SELECT DISTINCT owner_id, seq, ts, repo_id, task_id, body FROM command_log"

LATE_COMMAND_REPORT_SQL = """
WITH d AS (SELECT DISTINCT owner_id, seq, ts FROM command_log),
w AS (
  SELECT *, max(ts) OVER (PARTITION BY owner_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ts
  FROM d
)
SELECT owner_id, seq, ts, CAST(floor((epoch_us(prior_ts) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM w WHERE ts < prior_ts - INTERVAL 1 HOUR
"""

EVIDENCE_LINK_REUSE_SQL = f"""
WITH used AS (
  SELECT owner_id, task_id, regexp_replace(link, '^[{_BLANK}]+|[{_BLANK}]+$', '', 'g') AS link
  FROM task_progress
  WHERE completed AND link IS NOT NULL AND regexp_matches(link, '[^{_BLANK}]')
)
SELECT link, CAST(count(*) AS BIGINT) AS uses, CAST(count(DISTINCT owner_id) AS BIGINT) AS owners
FROM used GROUP BY link HAVING count(*) >= 2
"""
