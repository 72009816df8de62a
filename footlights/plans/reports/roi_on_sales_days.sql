-- The return on ad spend where tickets sold.
WITH sold AS (
    SELECT *, row_number() OVER (ORDER BY d DESC, revenue DESC, city)::INTEGER AS place
    FROM roi_daily
    WHERE revenue IS NOT NULL
)
SELECT d, city, revenue AS net_revenue, tickets_sold, coalesce(spend, 0) AS spend,
       coalesce(clicks, 0) AS clicks, coalesce(impressions, 0) AS impressions,
       roas, coalesce(cpc, 0) AS cpc, coalesce(cpt, 0) AS cpt,
       CASE WHEN place <= 20 AND d >= DATE '2026-01-13' THEN place END AS recent_position
FROM sold
