-- One clean sale per paid order.
SELECT order_id, event_id, city, utm_source, utm_medium, utm_campaign, utm_content, utm_term,
       sale_ts, tickets_sold, revenue, currency
FROM current_sales
