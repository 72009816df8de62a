-- Every spelling of a city with its standard name, ignoring case, spaces and punctuation.
WITH spellings AS (
    SELECT city AS city_text, count(*) AS row_count,
           regexp_replace(lower(city), '[^\p{L}\p{N}_-]', '', 'g') AS cleaned
    FROM (SELECT city FROM ticket_orders UNION ALL SELECT city FROM order_changes
          UNION ALL SELECT city FROM sales_reports UNION ALL SELECT city FROM event_catalog
          UNION ALL SELECT city_tag FROM ad_stats)
    WHERE city IS NOT NULL
    GROUP BY city
)
SELECT city_text, row_count, cleaned, alias_id IS NOT NULL AS has_alias,
       CASE WHEN alias_id IS NULL THEN cleaned ELSE folded(city) END AS standard_city
FROM spellings LEFT JOIN city_aliases
  ON nullif(cleaned, '') = regexp_replace(lower(alias), '[^\p{L}\p{N}_-]', '', 'g')
QUALIFY row_number() OVER (PARTITION BY city_text ORDER BY alias_id DESC) = 1
