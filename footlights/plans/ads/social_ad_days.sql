-- The latest figures of every social ad and day.
SELECT * EXCLUDE (city_tag, fetched_at, stat_id, entry_no)
FROM social_ad_entries
QUALIFY row_number() OVER (PARTITION BY stat_date, account_id, campaign_id, ad_id
                           ORDER BY fetched_at DESC, stat_id DESC, entry_no DESC) = 1
