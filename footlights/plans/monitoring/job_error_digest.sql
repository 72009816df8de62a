-- The last week's failures per job and message.
SELECT job, coalesce(message, '') AS message, count(*) AS runs, max(started_at) AS last_run,
       (sum(count(*)) OVER (PARTITION BY job))::BIGINT AS job_failures,
       max(max(started_at)) OVER (PARTITION BY job) AS job_last_failure
FROM job_runs
WHERE status IN ('error', 'failed') AND started_at >= TIMESTAMP '2026-01-13 00:00:00'
GROUP BY 1, 2
