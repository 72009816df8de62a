-- The first arrival of every change.
SELECT order_id, updated_at, change_id, fetched_at, event_id, status,
       tickets_count::BIGINT AS tickets_count, as_money(total_amount) AS total_amount,
       as_money(refund_amount) AS refund_amount
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY change_id) = 1
