-- The live sales mart as built at noon on 18 January, refreshed from 17 January on.
WITH live AS (
    SELECT * FROM order_cdc_ingest
    WHERE loaded_at < TIMESTAMP '2026-01-18 12:00:00' OR event_date >= DATE '2026-01-17'
    QUALIFY op = 'UPSERT' AND row_number() OVER (
        PARTITION BY event_date, city, event_id, order_id ORDER BY loaded_at DESC, change_id DESC) = 1
)
SELECT event_date, city, event_id, total(tickets_sold) AS tickets_sold,
       total(net_revenue * 100) AS net_minor, max(loaded_at) AS loaded_at
FROM live
GROUP BY ALL
