-- The latest status of every barcode.
SELECT json_text(either(item.barcode, item.code)) AS barcode,
       json_text(item.event_id) AS event_id,
       json_text(item.show_id) AS show_id,
       json_text(item.status) AS status,
       time_text(json_text(either(item.checked_at, item.scanned_at))) AS checked_at
FROM api_items
WHERE resource = 'barcodes' AND barcode <> ''
QUALIFY row_number() OVER (
    PARTITION BY barcode ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
