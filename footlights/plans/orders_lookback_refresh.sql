-- The daily facts after three scheduled runs, each of which wrote the days listed for it.
WITH runs(run_at, first_day) AS (
    VALUES (TIMESTAMP '2026-01-19 00:00:00', DATE '2025-12-20'),
           (TIMESTAMP '2026-01-20 00:00:00', DATE '2026-01-19'),
           (TIMESTAMP '2026-01-20 18:00:00', DATE '2026-01-20')
), seen AS (
    SELECT *
    FROM assessed_order_copies JOIN runs ON fetched_at <= run_at
    QUALIFY row_number() OVER (
        PARTITION BY run_at, order_id ORDER BY fetched_at DESC, copy_id DESC) = 1
)
SELECT sale_ts::DATE AS sales_date, event_id, city,
       total(tickets_sold) AS tickets_sold, money_total(revenue) AS revenue, run_at
FROM seen
WHERE reason IS NULL AND sale_ts >= first_day AND sale_ts < run_at
GROUP BY ALL
