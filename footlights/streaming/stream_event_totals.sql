-- Each event's 14-day sales and the time of its most recently fetched sale.
SELECT event_id, city, arg_max(sale_ts, (fetched_at, copy_id)) AS latest_sale_ts,
       total(tickets_sold) AS tickets_sold_14d, money_total(revenue) AS revenue_14d
FROM current_sales
WHERE sales_date >= DATE '2026-01-06'
GROUP BY ALL
