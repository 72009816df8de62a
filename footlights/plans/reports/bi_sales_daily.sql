-- Net sales per day, canonical city and event.
SELECT event_date AS d, coalesce(canonical, city) AS city, event_id,
       total(tickets_sold) AS tickets_sold, money_total(net_revenue) AS revenue,
       ratio(sum(net_revenue), sum(tickets_sold)) AS avg_ticket,
       arg_max(currency, (loaded_at, change_id)) AS currency, max(loaded_at) AS loaded_at
FROM order_cdc_state LEFT JOIN canonical_cities ON alias = city
GROUP BY 1, 2, 3
