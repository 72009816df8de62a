-- The live ad mart as built at noon on 18 January, refreshed from 17 January on.
WITH seen AS (
    SELECT * RENAME (city AS reported) FROM ad_figure_versions
    WHERE loaded_at < TIMESTAMP '2026-01-18 12:00:00' OR stat_date >= DATE '2026-01-17'
    QUALIFY row_number() OVER (PARTITION BY stat_date, city, campaign_id, ad_id
                               ORDER BY loaded_at DESC, stat_id DESC, entry_no DESC) = 1
)
SELECT stat_date, coalesce(canonical, reported) AS city, total(impressions) AS impressions,
       total(clicks) AS clicks, total(spend * 100) AS spend_minor, max(loaded_at) AS loaded_at
FROM seen LEFT JOIN canonical_cities ON alias = reported
GROUP BY ALL
