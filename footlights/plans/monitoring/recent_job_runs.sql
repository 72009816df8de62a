-- The 50 newest runs.
SELECT row_number() OVER (ORDER BY started_at DESC, run_id DESC)::INTEGER AS rank_no,
       run_id, job, started_at, status, epoch(finished_at - started_at) / 60 AS duration_minutes,
       rows_processed, message
FROM job_runs
QUALIFY rank_no <= 50
