-- The exact distinct buyers that the sketches estimate.
WITH purchases AS (
    SELECT coalesce(canonical, city) AS place, strftime(sale_ts, '%Y-%m') AS period, client_id
    FROM current_sales LEFT JOIN canonical_cities ON alias = city
    WHERE client_id IS NOT NULL
)
SELECT CASE WHEN place IS NULL AND period IS NULL THEN 'all' WHEN place IS NULL THEN 'month'
            WHEN period IS NULL THEN 'city' ELSE 'city_month' END AS level,
       coalesce(place, '') AS city, coalesce(period, '') AS month,
       count(*) AS order_count, count(DISTINCT client_id) AS buyers
FROM purchases
GROUP BY CUBE (place, period)
HAVING count(*) > 0
