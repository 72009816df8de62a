-- The latest profile of every buyer.
SELECT json_text(either(item.id, item.client_id)) AS client_id,
       lower(json_text(item.email)) AS email,
       json_text(either(item.details.phone, item.phone)) AS phone,
       json_text(either(item.details.name, item.name)) AS first_name,
       json_text(either(item.details.surname, item.surname)) AS last_name,
       json_text(either(item.details.middlename, item.middlename)) AS middle_name
FROM api_items
WHERE resource = 'clients' AND client_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY client_id ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
