-- The 20 cities with the highest revenue reported in the last week.
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, city)::INTEGER AS rank_no, city,
       total(tickets_sold) AS total_tickets, money_total(revenue) AS total_revenue
FROM current_reports
WHERE report_date >= DATE '2026-01-13'
GROUP BY city
QUALIFY rank_no <= 20
