-- The last week's runs per job and outcome.
WITH week AS (
    SELECT *, CASE status WHEN 'ok' THEN 'success' WHEN 'failed' THEN 'error' ELSE status END AS outcome,
           json_integer(json_extract(TRY_CAST(metrics AS JSON), '$.duration')) AS duration
    FROM job_runs
    WHERE started_at >= TIMESTAMP '2026-01-13 00:00:00'
), rates AS (
    SELECT job, avg(CASE outcome WHEN 'success' THEN 100 WHEN 'error' THEN 0 END) AS success_rate_pct
    FROM week
    GROUP BY job
)
SELECT job, outcome, count(*) AS runs, max(started_at) AS last_run, avg(rows_processed) AS avg_rows,
       avg(duration) AS avg_duration, max(duration) AS max_duration, success_rate_pct
FROM week JOIN rates USING (job)
GROUP BY ALL
