-- The current report lines by currency, city, report day and business day.
WITH labelled AS (
    SELECT *, unnest(['currency', 'city', 'report_date', 'event_date']) AS dimension,
           unnest([currency, city, report_date::VARCHAR, event_date::VARCHAR]) AS value
    FROM current_reports
)
SELECT dimension, value, count(*) AS report_rows, total(tickets_sold) AS tickets_sold,
       money_total(revenue) AS revenue, money_total(net_revenue) AS net_revenue
FROM labelled
GROUP BY ALL
