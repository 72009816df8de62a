-- The ad mart as built on 5 January, with 3 to 15 January rebuilt from everything.
WITH seen AS (
    SELECT stat_date, coalesce(city, '') AS guess, impressions, clicks, spend
    FROM social_ad_entries LEFT JOIN ad_city_extraction USING (ad_id)
    WHERE fetched_at < TIMESTAMP '2026-01-05 00:00:00'
       OR stat_date BETWEEN DATE '2026-01-03' AND DATE '2026-01-15'
    QUALIFY row_number() OVER (PARTITION BY stat_date, account_id, campaign_id, ad_id
                               ORDER BY fetched_at DESC, stat_id DESC, entry_no DESC) = 1
)
SELECT stat_date, coalesce(canonical, guess) AS city, total(impressions) AS impressions,
       total(clicks) AS clicks, total(spend * 100) AS spend_minor
FROM seen LEFT JOIN canonical_cities ON alias = guess
GROUP BY ALL
