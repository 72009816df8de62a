-- What three loads over all their input hold for each day from 90 days ago to today.
WITH stored AS (
    SELECT 'sales' AS source, event_date AS d, tickets_sold, revenue - refunds AS amount
    FROM legacy_sales_load
    UNION ALL
    SELECT 'social', stat_date, NULL, spend FROM social_ads_ingest
    UNION ALL
    SELECT 'search', stat_date, NULL, spend FROM search_ads_ingest
)
SELECT d, count(*) FILTER (source = 'sales') AS sales_rows,
       count(*) FILTER (source = 'social') AS social_rows,
       count(*) FILTER (source = 'search') AS search_rows,
       total(tickets_sold) AS tickets_sold,
       money_total(if(source = 'sales', amount, NULL)) AS net_revenue,
       money_total(if(source = 'social', amount, NULL)) AS social_spend,
       money_total(if(source = 'search', amount, NULL)) AS search_spend,
       ratio(net_revenue, greatest(0, sum(if(source = 'sales', 0, amount)))) AS romi
FROM stored
WHERE d BETWEEN DATE '2025-10-22' AND DATE '2026-01-20'
GROUP BY d
