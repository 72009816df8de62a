-- Every order whose latest change is no delete.
SELECT event_date, city, event_id, order_id, tickets_sold, net_revenue, currency, loaded_at, change_id
FROM order_cdc_ingest
QUALIFY op = 'UPSERT' AND row_number() OVER (
    PARTITION BY event_date, city, event_id, order_id ORDER BY loaded_at DESC, change_id DESC) = 1
