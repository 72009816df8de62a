-- The latest terms of every promo code.
SELECT json_text(either(item.id, item.promo_code_id)) AS promo_code_id,
       json_text(item.code) AS code,
       json_text(item.discount_type) AS discount_type,
       json_digits(item.discount_value)::DOUBLE AS discount_value,
       time_text(json_text(item.valid_from)) AS valid_from,
       time_text(json_text(item.valid_to)) AS valid_to
FROM api_items
WHERE resource = 'promo_codes' AND promo_code_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY promo_code_id ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
