-- The last 30 days of reported sales per city.
SELECT city, total(tickets_sold) AS total_tickets, money_total(net_revenue) AS net_revenue,
       count(*) AS report_rows, avg(tickets_sold) AS avg_tickets,
       count(DISTINCT event_date) AS days_with_sales
FROM current_reports
WHERE event_date >= DATE '2025-12-21'
GROUP BY city
