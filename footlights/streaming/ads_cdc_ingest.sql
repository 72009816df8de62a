-- The latest captured figures per day, city, campaign and ad.
SELECT * EXCLUDE (stat_id, entry_no)
FROM ad_figure_versions
QUALIFY row_number() OVER (PARTITION BY stat_date, city, campaign_id, ad_id
                           ORDER BY loaded_at DESC, stat_id DESC, entry_no DESC) = 1
