-- The last 30 days per campaign and city, with the revenue tagged for that city.
WITH campaigns AS (
    SELECT campaign, city, total(impressions) AS impressions, total(clicks) AS clicks,
           money_total(spend) AS spend
    FROM ad_channel_totals
    GROUP BY campaign, city
), tagged AS (
    SELECT coalesce(canonical, tag_part(utm_content, 1)) AS tagged_city,
           money_total(revenue) AS city_revenue
    FROM current_sales LEFT JOIN canonical_cities ON alias = nullif(tag_part(utm_content, 1), '')
    WHERE sales_date >= DATE '2025-12-21'
    GROUP BY 1
)
SELECT campaigns.*, if(clicks > 0, ratio(clicks, impressions), 0) AS ctr,
       if(clicks > 0, ratio(spend, clicks), 0) AS cpc, city_revenue,
       CASE WHEN spend > 0 THEN ratio(city_revenue, spend) END AS romi
FROM campaigns LEFT JOIN tagged ON tagged_city = nullif(city, '')
