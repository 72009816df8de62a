-- The live orders per business day, city and event.
SELECT event_date, city, event_id, count(*) AS order_count, total(tickets_sold) AS tickets_sold,
       total(net_revenue * 100) AS net_minor, max(loaded_at) AS loaded_at
FROM order_cdc_state
GROUP BY ALL
