-- One row per ad and day of both networks.
SELECT 'social' AS source, stat_date AS d, impressions, clicks, spend, COLUMNS('^utm_')
FROM social_ad_days
UNION ALL
SELECT 'search', stat_date, impressions, clicks, spend, COLUMNS('^utm_')
FROM search_ad_days
