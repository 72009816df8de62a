-- The ad days of both networks under the city that their content tag names.
SELECT a.*, coalesce(canonical, tag_part(utm_content, 1)) AS city
FROM ad_days a
LEFT JOIN canonical_cities ON alias = nullif(tag_part(utm_content, 1), '')
