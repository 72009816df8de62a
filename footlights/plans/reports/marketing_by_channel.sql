-- Each network's spend per day and city beside that city's sales.
WITH spent AS (
    SELECT d, city, source, money_total(spend) AS spend_total FROM ad_days_by_city GROUP BY ALL
)
SELECT spent.*, revenue AS net_revenue,
       CASE WHEN spend_total > 0 THEN ratio(revenue, spend_total) END AS romi
FROM spent LEFT JOIN city_sales s ON s.d = spent.d AND s.city = nullif(spent.city, '')
