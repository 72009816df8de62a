-- The daily spend of both networks by ad tags.
SELECT d, source, utm_source, utm_medium, utm_campaign, utm_content, utm_term,
       money_total(spend) AS spend
FROM ad_days
GROUP BY ALL
