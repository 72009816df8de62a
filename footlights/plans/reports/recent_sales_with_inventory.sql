-- Two weeks of daily sales with event names, stock and 14-day totals.
WITH fortnight AS (
    SELECT event_id, city, total(tickets_sold) AS tickets_14d, money_total(revenue) AS revenue_14d
    FROM sales_daily_fact
    WHERE sales_date >= DATE '2026-01-07'
    GROUP BY event_id, city
)
SELECT sales_date, event_id, f.city, event_name, tickets_sold, revenue,
       tickets_total, tickets_left, snapshot_ts, tickets_14d, revenue_14d
FROM sales_daily_fact f
LEFT JOIN fortnight USING (event_id, city)
LEFT JOIN last_known_stock USING (event_id, city)
LEFT JOIN events_dimension_load USING (event_id)
WHERE sales_date >= DATE '2026-01-06'
