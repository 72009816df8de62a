-- The first sighting of every paid order.
WITH dated AS (
    SELECT *, time_text(coalesce(nullif(payed_at, ''), created_at))::DATE AS sale_date
    FROM ticket_orders
    WHERE payed IN ('1', 'true') AND order_id IS NOT NULL AND event_id IS NOT NULL
)
SELECT sale_date, event_id, order_id, coalesce(e.city, '') AS city,
       coalesce(list_sum(list_transform(baskets, lambda b: integer_text(b.quantity))), 0)::BIGINT
           AS tickets_sold,
       as_money(coalesce(price, 0)) AS revenue,
       as_money(coalesce(list_sum(list_transform(baskets, lambda b: b.refunded_amount)), 0)) AS refunds,
       coalesce(nullif(currency, ''), 'RUB') AS currency
FROM dated LEFT JOIN events_dimension_load e USING (event_id)
WHERE sale_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_date, event_id, order_id ORDER BY fetched_at, copy_id) = 1
