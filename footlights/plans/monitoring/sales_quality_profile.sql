-- Empty, zero, negative and implausible values among the current report lines.
SELECT count(*) AS total_rows,
       count(*) FILTER (event_id IS NULL) AS missing_event_id,
       count(*) FILTER (event_name = '') AS empty_event_name,
       count(*) FILTER (city = '') AS empty_city,
       count(*) FILTER (tickets_sold = 0) AS zero_tickets,
       count(*) FILTER (revenue = 0) AS zero_revenue,
       count(*) FILTER (revenue < 0) AS negative_revenue,
       count(*) FILTER (tickets_sold > 10000) AS high_tickets,
       count(*) FILTER (revenue > 1000000) AS high_revenue,
       count(*) FILTER (refunds_amount > revenue) AS high_refunds,
       count(*) FILTER (event_date > DATE '2026-01-20') AS future_dates,
       count(DISTINCT city) AS cities, min(event_date) AS min_date, max(event_date) AS max_date,
       as_money(min(revenue) FILTER (revenue > 0)) AS min_revenue,
       as_money(max(revenue) FILTER (revenue > 0)) AS max_revenue,
       avg(revenue) FILTER (revenue > 0) AS avg_revenue,
       as_money(sum(revenue) FILTER (revenue > 0)) AS total_revenue
FROM current_reports
