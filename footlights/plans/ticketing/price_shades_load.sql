-- The latest name and colour of every price band.
SELECT json_text(either(item.id, item.shade_id)) AS shade_id,
       json_text(item.name) AS name,
       json_text(either(item.color, item.hex)) AS color
FROM api_items
WHERE resource = 'price_shades' AND shade_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY shade_id ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
