-- The latest version of every sales report line.
SELECT *, revenue - refunds_amount AS net_revenue
FROM sales_reports
QUALIFY row_number() OVER (PARTITION BY report_date, event_date, event_id, city, event_name
                           ORDER BY ingested_at DESC, row_id DESC) = 1
