-- The latest state of every ticket sold through a partner.
SELECT json_text(either(item.id, item.ticket_id)) AS ticket_id,
       json_text(item.external_order_id) AS external_order_id,
       json_text(item.event_id) AS event_id,
       json_text(item.show_id) AS show_id,
       json_text(item.external_id) AS external_id,
       json_text(item.barcode) AS barcode,
       if(item.paid::VARCHAR IN ('true', '1', '1.0', '"1"', '"true"'), 1, 0) AS paid,
       as_money(json_digits(item.price)) AS price
FROM api_items
WHERE resource = 'partner_tickets'
QUALIFY row_number() OVER (PARTITION BY ticket_id, external_order_id
                           ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
