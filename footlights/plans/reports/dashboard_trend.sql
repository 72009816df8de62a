-- The dashboards' daily lines for the last 30 days.
SELECT d, money_total(revenue) AS revenue, total(tickets_sold) AS tickets_sold,
       money_total(spend) AS spend, ratio(sum(revenue), sum(spend)) AS roas,
       ratio(sum(spend), sum(clicks)) AS cpc, ratio(sum(spend), sum(tickets_sold)) AS cpt,
       avg(roas) AS avg_roas
FROM roi_daily
WHERE d BETWEEN DATE '2025-12-21' AND DATE '2026-01-20'
GROUP BY d
