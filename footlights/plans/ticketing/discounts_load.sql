-- The latest definition of every discount.
SELECT json_text(either(item.id, item.discount_id)) AS discount_id,
       json_text(item.name) AS name,
       json_text(either(item.discount_type, item.type)) AS discount_type,
       json_digits(either(item.value, item.discount_value))::DOUBLE AS discount_value
FROM api_items
WHERE resource = 'discounts' AND discount_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY discount_id ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
