-- Each network's last 30 days per campaign and city.
SELECT source, utm_campaign AS campaign, city, total(impressions) AS impressions,
       total(clicks) AS clicks, money_total(spend) AS spend,
       if(sum(clicks) > 0, ratio(sum(clicks), sum(impressions)), 0) AS ctr,
       if(sum(clicks) > 0, ratio(sum(spend), sum(clicks)), 0) AS cpc
FROM ad_days_by_city
WHERE d >= DATE '2025-12-21'
GROUP BY 1, 2, 3
