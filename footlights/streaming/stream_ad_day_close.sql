-- Each ad's last figures from before its day closed, and the last of those that came afterwards.
WITH delivered AS (
    SELECT DISTINCT v.*, delivery
    FROM ad_figure_versions v JOIN delivery_spans ON loaded_at >= opens AND loaded_at < closes
), reached AS (
    SELECT delivery AS closing, max(stat_date) AS newest FROM delivered GROUP BY ALL
), closed AS (
    SELECT *, (SELECT min(closing) FROM reached WHERE newest >= stat_date + 2) AS closed_in
    FROM delivered
), judged AS (
    SELECT *, coalesce(delivery > closed_in, false) AS is_late,
           row_number() OVER (ORDER BY loaded_at, stat_id, entry_no) AS place
    FROM closed
)
SELECT stat_date, city, campaign_id, ad_id, closed_in,
       arg_max(impressions, place) FILTER (NOT is_late) AS impressions,
       arg_max(clicks, place) FILTER (NOT is_late) AS clicks,
       arg_max(spend, place) FILTER (NOT is_late) AS spend,
       count(*) FILTER (is_late) AS late_entries,
       arg_max(impressions, place) FILTER (is_late) AS restated_impressions,
       arg_max(clicks, place) FILTER (is_late) AS restated_clicks,
       arg_max(spend, place) FILTER (is_late) AS restated_spend
FROM judged
GROUP BY ALL
