-- The outcome of each smoke check, without its message.
WITH checks(check_name, holds) AS (
    SELECT source || '_freshness', coalesce(latest_date >= DATE '2026-01-18', false)
    FROM source_freshness
    UNION ALL
    SELECT 'no_duplicates', count(*) = count(DISTINCT (event_date, city, event_name))
    FROM current_reports
    UNION ALL
    SELECT 'romi_calculations', count(*) > 0
    FROM marketing_daily_status WHERE d >= DATE '2026-01-13' AND romi > 0
    UNION ALL
    SELECT 'job_runs_success', count(*) > 0
    FROM job_runs WHERE status IN ('ok', 'success') AND started_at >= TIMESTAMP '2026-01-19 18:00:00'
    UNION ALL
    SELECT 'no_critical_alerts', count(*) = 0 FROM failure_alerts WHERE kind = 'failed_job'
)
SELECT check_name, if(holds, 'OK', 'ERROR') AS status FROM checks
UNION ALL
SELECT 'system_health',
       CASE WHEN count(*) = 0 THEN 'OK' WHEN count(*) <= 2 THEN 'WARNING' ELSE 'ERROR' END
FROM checks
WHERE NOT holds
