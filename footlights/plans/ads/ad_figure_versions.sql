-- Every fetched figure of a finished day, under its reported city.
SELECT stat_date,
       coalesce(nullif(folded(city_tag), ''), nullif(lower(utm_content), ''), 'unknown') AS city,
       campaign_id, ad_id, impressions, clicks, spend, fetched_at AS loaded_at, stat_id, entry_no
FROM social_ad_entries
WHERE stat_date <= DATE '2026-01-19'
