-- Every object listed on a sound page of an API list.
WITH pages AS (
    SELECT response_id, resource, fetched_at, TRY_CAST(body AS JSON) AS page
    FROM api_responses
    WHERE http_status = 200
      AND resource IN ('clients', 'price_shades', 'discounts', 'promo_codes', 'barcodes',
                       'partner_tickets', 'daily_sales')
), listed AS (
    SELECT *, list_filter(
        CASE WHEN json_type(page) = 'ARRAY' THEN json_extract(page, '$[*]')
             WHEN json_type(page, '$.data') = 'ARRAY' THEN json_extract(page, '$.data[*]')
             ELSE json_extract(page, '$.results[*]') END,
        lambda element: json_type(element) = 'OBJECT') AS objects
    FROM pages
)
SELECT response_id, resource, fetched_at,
       generate_subscripts(objects, 1) AS item_no, unnest(objects) AS item
FROM listed
