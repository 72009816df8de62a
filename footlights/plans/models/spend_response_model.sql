-- Each city's least-squares line of revenue over spend.
WITH moments AS (
    SELECT city, count(*) AS days, avg(revenue) AS mean_revenue, avg(spend) AS mean_spend,
           covar_pop(revenue, spend) AS covariance,
           if(count(*) >= 3 AND count(DISTINCT spend) > 1, var_pop(spend), NULL) AS spend_variance,
           if(count(DISTINCT revenue) > 1, var_pop(revenue), NULL) AS revenue_variance
    FROM roi_daily
    WHERE revenue IS NOT NULL AND spend IS NOT NULL
    GROUP BY city
)
SELECT city, days, covariance / spend_variance AS slope, mean_revenue - slope * mean_spend AS intercept,
       slope * covariance / revenue_variance AS r_squared
FROM moments
