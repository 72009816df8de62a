-- Daily social ad figures with names, guessed city, spend in minor units and a numeric key.
SELECT stat_date, s.account_id, s.campaign_id, ad_id,
       coalesce(c.name, '') AS campaign_name, coalesce(a.name, '') AS ad_name,
       coalesce(city, '') AS city, impressions, clicks, (spend * 100)::BIGINT AS spend_minor,
       lower(utm_source) AS utm_source, lower(utm_medium) AS utm_medium,
       lower(utm_campaign) AS utm_campaign, lower(utm_content) AS utm_content,
       lower(utm_term) AS utm_term,
       ('0x' || left(md5(lower(concat_ws('|', stat_date, s.account_id, s.campaign_id, ad_id,
           utm_source, utm_medium, utm_campaign, utm_content, utm_term))), 16)
       )::UBIGINT::DECIMAL(20, 0) AS dedup_key
FROM social_ad_days s
LEFT JOIN ad_city_extraction USING (ad_id)
LEFT JOIN ad_objects a ON a.kind = 'ad' AND a.object_id = ad_id
LEFT JOIN ad_objects c ON c.kind = 'campaign' AND c.object_id = s.campaign_id
