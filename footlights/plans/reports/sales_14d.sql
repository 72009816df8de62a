-- The sales reported in the last 14 days.
SELECT event_date AS d, city, event_id, event_name, total(tickets_sold) AS tickets_sold,
       money_total(revenue) AS revenue, money_total(refunds_amount) AS refunds_amount
FROM sales_reports_compaction
WHERE report_date >= DATE '2026-01-06'
GROUP BY ALL
