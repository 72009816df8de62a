-- Daily search ad facts with the show that their content tag names.
SELECT s.*, coalesce(canonical, tag_part(utm_content, 1)) AS utm_city,
       ('0' || tag_part(utm_content, 2))::INTEGER AS utm_day,
       ('0' || tag_part(utm_content, 3))::INTEGER AS utm_month
FROM search_ad_days s
LEFT JOIN canonical_cities ON alias = nullif(tag_part(utm_content, 1), '')
