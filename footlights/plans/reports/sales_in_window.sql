-- The current sales of the last 24 hours.
SELECT *
FROM orders_ingest
WHERE sale_ts >= TIMESTAMP '2026-01-19 18:00' AND sale_ts < TIMESTAMP '2026-01-20 18:00'
