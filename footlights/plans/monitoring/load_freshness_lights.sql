-- The time since each feed last delivered.
WITH deliveries(source, landed) AS (
    SELECT unnest(['sales', 'ads', 'mail', 'inventory']), NULL::TIMESTAMP
    UNION ALL SELECT 'sales', fetched_at FROM order_changes
    UNION ALL SELECT 'ads', fetched_at FROM ad_stats
    UNION ALL SELECT 'mail', received_at FROM mail_contents
    UNION ALL SELECT 'inventory', fetched_at FROM api_responses
              WHERE resource = 'event_seats' AND http_status = 200
), feeds AS (
    SELECT source, max(landed) AS last_loaded_at,
           count(*) FILTER (landed >= TIMESTAMP '2026-01-18 18:00:00') AS rows_48h
    FROM deliveries
    GROUP BY source
), with_overall AS (
    SELECT * FROM feeds
    UNION ALL
    SELECT 'overall', if(count(last_loaded_at) = 2, min(last_loaded_at), NULL), NULL
    FROM feeds WHERE source IN ('sales', 'ads')
)
SELECT source, last_loaded_at,
       date_diff('hour', last_loaded_at, TIMESTAMP '2026-01-20 18:00:00') AS hours_since,
       date_diff('minute', last_loaded_at, TIMESTAMP '2026-01-20 18:00:00') AS minutes_since, rows_48h,
       CASE WHEN source IN ('mail', 'inventory') THEN NULL
            WHEN hours_since <= if(source = 'sales', 2, 3) THEN 'green'
            WHEN hours_since <= if(source = 'sales', 6, 8) THEN 'yellow'
            ELSE 'red' END AS light
FROM with_overall
