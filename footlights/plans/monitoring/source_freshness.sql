-- How many days each source lags behind.
WITH lags(source, latest_date, total_rows) AS (
    SELECT 'sales', max(event_date), count(*) FROM current_reports
    UNION ALL SELECT 'social_ads', max(stat_date), count(*) FROM social_ad_days
    UNION ALL SELECT 'search_ads', max(stat_date), count(*) FROM search_ad_days
), graded AS (
    SELECT *, (DATE '2026-01-20' - latest_date)::INTEGER AS days_behind,
           CASE WHEN days_behind <= 1 THEN 1 WHEN days_behind = 2 THEN 2 ELSE 3 END AS grade
    FROM lags
)
SELECT source, latest_date, days_behind, total_rows, ['ok', 'warning', 'error'][grade] AS status,
       ['ok', 'warning', 'error'][max(grade) OVER ()] AS overall_status
FROM graded
