-- Social ad figures per day and canonical city.
SELECT stat_date AS d, coalesce(canonical, city) AS city, total(impressions) AS impressions,
       total(clicks) AS clicks, money_total(spend) AS spend,
       ratio(100 * sum(clicks), sum(impressions)) AS ctr_pct, ratio(sum(spend), sum(clicks)) AS cpc,
       ratio(1000 * sum(spend), sum(impressions)) AS cpm, max(loaded_at) AS loaded_at
FROM ads_cdc_ingest LEFT JOIN canonical_cities ON alias = city
GROUP BY 1, 2
