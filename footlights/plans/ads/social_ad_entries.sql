-- Every fetched day of every social ad, restatements included.
WITH entries AS (
    SELECT *, generate_subscripts(stats, 1) AS entry_no, unnest(stats) AS entry
    FROM ad_stats
    WHERE ad_id IS NOT NULL
)
SELECT date_text(left(entry.day, 10), '%Y-%m-%d') AS stat_date, account_id,
       coalesce(a.campaign_id, e.campaign_id, ad_id) AS campaign_id, ad_id,
       coalesce(entry.impressions, 0) AS impressions, coalesce(entry.clicks, 0) AS clicks,
       as_money(coalesce(number_digits(entry.spent), '0')) AS spend,
       coalesce(utm_source, '') AS utm_source, coalesce(utm_medium, '') AS utm_medium,
       coalesce(utm_campaign, '') AS utm_campaign, coalesce(utm_content, '') AS utm_content,
       coalesce(utm_term, '') AS utm_term,
       city_tag, fetched_at, stat_id, entry_no
FROM entries e LEFT JOIN described_ads a USING (ad_id)
WHERE stat_date IS NOT NULL
