-- Recently failed runs and stale sources.
SELECT 'failed_job' AS kind, run_id AS subject, job AS name, started_at, message,
       NULL::INTEGER AS days_behind
FROM job_runs
WHERE status IN ('error', 'failed') AND started_at >= TIMESTAMP '2026-01-19 18:00:00'
UNION ALL
SELECT 'stale_source', source, source, NULL, NULL, days_behind
FROM source_freshness
WHERE days_behind > 2
