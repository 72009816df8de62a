-- The ten best city days of the last week.
SELECT row_number() OVER (ORDER BY sum(net_revenue) DESC, event_date, city)::INTEGER AS rank_no,
       event_date, city, total(tickets_sold) AS tickets, money_total(net_revenue) AS net_revenue
FROM current_reports
WHERE event_date >= DATE '2026-01-13'
GROUP BY event_date, city
QUALIFY rank_no <= 10
