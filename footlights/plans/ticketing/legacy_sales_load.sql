-- The older API's latest accepted figures per day, city and event.
WITH items AS (
    SELECT time_text(json_text(item.event_date))::DATE AS event_date,
           lower(json_text(item.city)) AS city,
           json_text(item.event_name) AS event_name,
           json_text(item.event_id) AS event_id,
           as_count(if(json_exists(item, '$.tickets_sold'), json_digits(item.tickets_sold), '0'))
               AS tickets_sold,
           as_money(if(json_exists(item, '$.revenue'), json_digits(item.revenue), '0')) AS revenue,
           as_money(if(json_exists(item, '$.refunds'), json_digits(item.refunds), '0')) AS refunds,
           coalesce(nullif(json_text(item.currency), ''), 'RUB') AS currency,
           (fetched_at, response_id, item_no) AS version
    FROM api_items
    WHERE resource = 'daily_sales'
)
SELECT * EXCLUDE (version)
FROM items
WHERE event_date IS NOT NULL AND tickets_sold IS NOT NULL AND revenue IS NOT NULL
  AND refunds IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_date, city, event_name ORDER BY version DESC) = 1
