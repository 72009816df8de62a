-- The headline figures of the last 30 days.
SELECT money_total(revenue) AS revenue, total(tickets_sold) AS tickets_sold,
       ratio(sum(revenue), sum(tickets_sold)) AS avg_ticket, money_total(spend) AS spend,
       total(clicks) AS clicks, ratio(sum(revenue), sum(spend)) AS roas,
       ratio(sum(spend), sum(clicks)) AS cpc, ratio(sum(spend), sum(tickets_sold)) AS cpt,
       avg(roas) AS avg_roas, count(DISTINCT city) AS cities
FROM roi_daily
WHERE d BETWEEN DATE '2025-12-21' AND DATE '2026-01-20'
