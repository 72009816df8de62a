-- What both marts hold per day after November and December are backfilled.
SELECT 'ads' AS mart, stat_date AS d, count(DISTINCT coalesce(canonical, city)) AS row_count,
       total(clicks) AS units, total(spend_minor) AS amount_minor
FROM social_ads_export LEFT JOIN canonical_cities ON alias = city
WHERE stat_date BETWEEN DATE '2025-11-01' AND DATE '2025-12-31'
GROUP BY stat_date
UNION ALL
SELECT 'sales', event_date, count(DISTINCT (report_date, city, event_name)),
       total(tickets_sold), total(net_revenue * 100)
FROM current_reports
WHERE event_date BETWEEN DATE '2025-11-01' AND DATE '2025-12-31'
GROUP BY event_date
