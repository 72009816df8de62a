-- The events whose 14-day sales differ from one delivery to the next, each state built from scratch.
WITH sales AS (
    SELECT * FROM assessed_order_copies JOIN delivery_spans ON fetched_at < closes
    QUALIFY row_number() OVER (PARTITION BY delivery, order_id
                               ORDER BY fetched_at DESC, copy_id DESC) = 1
        AND reason IS NULL AND sale_ts >= DATE '2026-01-06'
), states AS (
    SELECT delivery, event_id, city, arg_max(sale_ts, (fetched_at, copy_id)) AS latest_sale_ts,
           total(tickets_sold) AS tickets_sold_14d, money_total(revenue) AS revenue_14d
    FROM sales
    GROUP BY ALL
)
SELECT delivery, event_id, city, if(n.latest_sale_ts IS NULL, 'DELETE', 'UPSERT') AS op,
       n.latest_sale_ts, n.tickets_sold_14d, n.revenue_14d
FROM states n
FULL JOIN (SELECT * REPLACE (delivery + 1 AS delivery) FROM states) o
    USING (delivery, event_id, city)
JOIN delivery_spans USING (delivery)
WHERE (n.latest_sale_ts, n.tickets_sold_14d, n.revenue_14d)
    IS DISTINCT FROM (o.latest_sale_ts, o.tickets_sold_14d, o.revenue_14d)
