-- Every job graded by its latest run.
SELECT job, started_at AS last_run, status AS last_status,
       CASE WHEN status NOT IN ('ok', 'success') THEN 'error'
            WHEN started_at >= TIMESTAMP '2026-01-20 17:00:00' THEN 'ok'
            WHEN started_at >= TIMESTAMP '2026-01-20 12:00:00' THEN 'warning'
            ELSE 'error' END AS health,
       max(started_at) FILTER (status IN ('ok', 'success')) OVER (PARTITION BY job) AS last_success
FROM job_runs
QUALIFY row_number() OVER (PARTITION BY job ORDER BY started_at DESC, run_id DESC) = 1
