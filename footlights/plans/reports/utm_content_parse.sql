-- The content tags on sales, decoded and in standard form.
WITH tags AS (
    SELECT utm_content, count(*) AS order_count,
           regexp_full_match(utm_content, '[a-zA-Zа-яА-Я-]+_\d\d_\d\d') AS has_form
    FROM current_sales
    WHERE utm_content <> ''
    GROUP BY utm_content
)
SELECT utm_content, order_count,
       if(has_form, coalesce(canonical, nullif(tag_part(utm_content, 1), '')), '') AS utm_city,
       if(has_form, TRY_CAST(tag_part(utm_content, 2) AS INTEGER), 0) AS utm_day,
       if(has_form, TRY_CAST(tag_part(utm_content, 3) AS INTEGER), 0) AS utm_month,
       CASE WHEN utm_day > 0 THEN utm_city || right(utm_content, 6) END AS standard_tag
FROM tags LEFT JOIN canonical_cities ON alias = nullif(tag_part(utm_content, 1), '')
