-- The share of the last week's sales without a traffic source, rounded half up in integers.
SELECT count(*) AS orders_last_7d, count(*) FILTER (utm_source = '') AS orders_without_utm,
       as_money((20000 * orders_without_utm + orders_last_7d) // greatest(2 * orders_last_7d, 1) * 0.01)
           AS pct_without_utm
FROM current_sales
WHERE sale_ts >= TIMESTAMP '2026-01-13 18:00:00'
