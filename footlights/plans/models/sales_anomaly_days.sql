-- Each city's finished days, scored against the city's median.
WITH centred AS (
    SELECT city, d, tickets_sold, median(tickets_sold) OVER (PARTITION BY city) AS median_tickets
    FROM city_sales
    WHERE d < DATE '2026-01-20'
), spread AS (
    SELECT *, median(abs(tickets_sold - median_tickets)) OVER (PARTITION BY city) AS mad,
           count(*) OVER (PARTITION BY city) AS days
    FROM centred
)
SELECT * EXCLUDE (days),
       CASE WHEN days >= 7 THEN 0.6745 * ratio(tickets_sold - median_tickets, mad) END AS score,
       coalesce(abs(score) > 3.5, false) AS is_anomaly
FROM spread
