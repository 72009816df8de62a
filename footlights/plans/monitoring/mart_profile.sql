-- Rows, dates and load times of both live marts.
WITH marts(mart, d, loaded_at) AS (
    SELECT unnest(['sales', 'ads']), NULL, NULL
    UNION ALL SELECT 'sales', event_date, loaded_at FROM stream_sales_mart
    UNION ALL SELECT 'ads', d, loaded_at FROM bi_ads_daily
)
SELECT mart, count(d) AS total_rows, min(d) AS min_date, max(d) AS max_date,
       count(DISTINCT loaded_at) AS distinct_loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       epoch(TIMESTAMP '2026-01-20 18:00:00' - last_loaded_at) / 3600 AS hours_since_load
FROM marts
GROUP BY mart
