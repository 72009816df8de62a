-- Social ad figures per campaign and day, and an empty row for each campaign without any.
SELECT campaign_id, campaign_name, stat_date, count(*) AS ads, total(impressions) AS impressions,
       total(clicks) AS clicks, money_total(spend_minor * 0.01) AS spend
FROM social_ads_export
GROUP BY 1, 2, 3
UNION ALL
SELECT object_id, coalesce(name, ''), NULL, 0, 0, 0, 0
FROM ad_objects
WHERE kind = 'campaign' AND object_id NOT IN (SELECT campaign_id FROM social_ads_export)
