-- The sales mart as built on 5 January, with 3 to 15 January rebuilt from everything.
WITH seen AS (
    SELECT * FROM sales_reports
    WHERE ingested_at < TIMESTAMP '2026-01-05 00:00:00'
       OR event_date BETWEEN DATE '2026-01-03' AND DATE '2026-01-15'
    QUALIFY row_number() OVER (PARTITION BY report_date, event_date, event_id, city, event_name
                               ORDER BY ingested_at DESC, row_id DESC) = 1
)
SELECT event_date, report_date AS sale_date, city, event_name, total(tickets_sold) AS tickets_sold,
       total(revenue * 100) AS revenue_minor, total(refunds_amount * 100) AS refunds_minor,
       total((revenue - refunds_amount) * 100) AS net_minor
FROM seen
GROUP BY ALL
