-- The log of upserts and deletes.
SELECT DISTINCT change_id, order_id, event_id, event_date, folded(city) AS city,
       coalesce(tickets_count, 0)::BIGINT AS tickets_sold,
       as_money(coalesce(total_amount, 0) - coalesce(refund_amount, 0)) AS net_revenue,
       coalesce(currency, 'RUB') AS currency,
       if(status = 'cancelled' AND refund_amount > 0, 'DELETE', 'UPSERT') AS op,
       updated_at, fetched_at AS loaded_at
FROM order_changes
WHERE event_id IS NOT NULL AND event_date IS NOT NULL
