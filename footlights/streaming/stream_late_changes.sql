-- Each day's changes by how late they came.
WITH lags AS (
    SELECT DISTINCT change_id, fetched_at::DATE AS load_date, total_amount,
           trunc(epoch(fetched_at - updated_at))::BIGINT AS seconds
    FROM order_changes
)
SELECT load_date,
       CASE WHEN seconds <= 100 * 60 THEN 'on_time'
            WHEN seconds <= 3 * 86400 + 45 * 60 THEN 'behind_watermark'
            ELSE 'outside_window' END AS lateness,
       count(*) AS changes, max(seconds) AS max_lag_seconds,
       money_total(coalesce(total_amount, 0)) AS total_amount
FROM lags
GROUP BY ALL
