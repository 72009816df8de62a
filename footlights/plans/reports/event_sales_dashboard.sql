-- Every event with its recent sales and last known stock.
WITH recent AS (
    SELECT event_id, city,
           total(if(sales_date = DATE '2026-01-20', tickets_sold, NULL)) AS tickets_today,
           money_total(if(sales_date = DATE '2026-01-20', revenue, NULL)) AS revenue_today,
           total(tickets_sold) AS tickets_14d, money_total(revenue) AS revenue_14d
    FROM sales_daily_fact
    WHERE sales_date >= DATE '2026-01-06'
    GROUP BY event_id, city
)
SELECT event_id, if(event_name = '', 'Unknown Event', event_name) AS event_name, city,
       tickets_today, revenue_today, tickets_14d, revenue_14d, tickets_total, tickets_left,
       snapshot_ts AS inventory_updated_at, start_date, end_date
FROM events_dimension_load
LEFT JOIN recent USING (event_id, city)
LEFT JOIN last_known_stock USING (event_id, city)
