-- Each event's sales per city over the 14 days that end today.
SELECT event_id, coalesce(event_name, '') AS event_name, f.city,
       total(tickets_sold) AS tickets_sold, money_total(revenue) AS revenue
FROM sales_daily_fact f LEFT JOIN events_dimension_load USING (event_id)
WHERE sales_date BETWEEN DATE '2026-01-07' AND DATE '2026-01-20'
GROUP BY 1, 2, 3
