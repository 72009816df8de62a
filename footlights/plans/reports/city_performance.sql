-- Cities over the last 30 days, with the ten best and the ten worst by mean return.
WITH cities AS (
    SELECT city, money_total(revenue) AS revenue, total(tickets_sold) AS tickets_sold,
           money_total(spend) AS spend, total(clicks) AS clicks, total(impressions) AS impressions,
           ratio(sum(revenue), sum(spend)) AS roas, ratio(sum(spend), sum(clicks)) AS cpc,
           ratio(sum(spend), sum(tickets_sold)) AS cpt, avg(roas) AS avg_roas
    FROM roi_daily
    WHERE d BETWEEN DATE '2025-12-21' AND DATE '2026-01-20'
    GROUP BY city
), placed AS (
    SELECT *, row_number() OVER (ORDER BY round(avg_roas, 6) DESC, city)::INTEGER AS best,
           row_number() OVER (PARTITION BY spend > 0 ORDER BY round(avg_roas, 6), city)::INTEGER AS worst
    FROM cities
)
SELECT * EXCLUDE (best, worst), CASE WHEN best <= 10 THEN best END AS top_position,
       CASE WHEN worst <= 10 AND spend > 0 THEN worst END AS bottom_position
FROM placed
